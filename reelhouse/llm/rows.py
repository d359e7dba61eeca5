"""Carry a document's other columns through an operator that rewrites its text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One column for all others, so that their names cannot clash with an operator's own.
CARRIED = "carried columns"


#: Rows that travel to Python at once; Spark's default of 10,000 suits short rows, not whole texts.
BATCH_ROWS = 1000
#: Bytes after which a batch is sent though it holds fewer rows; a longer row travels alone.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows; from now on the session sends at most :data:`BATCH_ROWS` or :data:`BATCH_BYTES` to Python at once."""
    conf = texts.sparkSession.conf
    rows = int(conf.get(_BATCH_SETTING))
    if rows <= 0 or rows > BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    conf.set(_BYTES_SETTING, str(BATCH_BYTES))
    return texts


def narrow(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a long, ``text``, and the carried columns if :func:`carry` packed them."""
    return docs.select(F.col("doc_id").cast("long"), "text", *[f"`{CARRIED}`" for c in docs.columns if c == CARRIED])


def carry(docs: DataFrame) -> DataFrame:
    """Pack every column but the text into one."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", others.alias(CARRIED))


def restore(rewritten: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, in their order, with the new text; ``n_chars`` follows it."""
    columns = []
    for field in docs.schema:
        column = F.col("text") if field.name == "text" else F.col(f"`{CARRIED}`")[field.name]
        if field.name == "n_chars":
            column = F.char_length("text").cast(field.dataType)
        columns.append(column.alias(field.name))
    return rewritten.select(*columns)
