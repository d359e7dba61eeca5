"""Labelled lines to train the model of secrets on.

Lines are laid out by rule from common forms of settings, code, logs and prose.
Every word and every secret in them is random: none was ever in use.
"""

from __future__ import annotations

import random
import string

#: Lines by form: S is a random secret, P a short password, W a word, D a number, T prose.
WITH_SECRETS = [
    "pwd = P", "DB_PASSWORD=P", "DB_PASSWORD=S", "passphrase: P", "W_password: \"P\"", "W login W password P", "password P",
    "client_secret: 'S'", "secret_key = \"S\"", "\"private_key\": \"S\",", "export W_ACCESS_KEY=S", "W_TOKEN=S", "key=S",
    "Authorization: Bearer S", "curl -H 'Authorization: Basic S' https://W.com/W", "X-Auth-Token: S", "auth_token => 'S',",
    "https://W:P@W.com/W", "postgres://W:P@W:D/W", "git clone https://W:S@W.org/W.git", "T token is S", "T S T", "S", "T key S.",
    "W.setCredentials(\"W\", \"S\");", "W(W, token=\"S\")", "W credential S W",
]
WITHOUT = [
    "T", "T", "T", "T", "T T T", "W = W", "W: W", "W = D", "W: D", "\"W\": \"W\",", "W=\"T\"", "T password is T", "T token T", "T key T",
    "password: W", "Forgot your password? T", "token W of W", "https://W.com/W/W?W=D", "see W.W.org/W-W-W.html", "W@W.com", "T W@W.com T",
    "/usr/W/W/W.py", "W version D.D.D-W", "D-D-D D:D:D W W", "+D (D) D-D", "T DDDD T", "DDDD", "UUID", "id: UUID", "CAMEL(CAMEL, W)", "CAMEL = W.CAMEL",
    "WWWW WWWW", "T: WWWW", "| W | W | D |", "# W ### W", "© D W. T", "W_W_W_W = D", "KEY_W_W: W", "T W-W-W T", "### W", "D.D.D.D",
]
_LETTERS = "abcdefghilmnoprstuvwz"


def _word(rng: random.Random) -> str:
    word = "".join(rng.choices(_LETTERS + "eeeaaioé", k=rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 14])))
    return rng.choice([word, word, word, word.capitalize(), word.upper()])


def _secret(rng: random.Random) -> str:
    alphabet = rng.choice([string.ascii_letters + string.digits] * 3 + [string.ascii_letters + string.digits + "+/_-", "0123456789abcdef"])
    body = "".join(rng.choices(alphabet, k=rng.choice([16, 20, 24, 32, 36, 40, 44, 64])))
    return rng.choice(["", "", "", f"{_word(rng).lower()}_", f"{_word(rng).lower()}-"]) + body


def _password(rng: random.Random) -> str:
    return _word(rng) + _word(rng) + "".join(rng.choices(string.digits + "!#$%*", k=rng.randint(1, 5)))


def _fill(rng: random.Random, form: str) -> tuple[str, list[tuple[int, int]]]:
    """A line of this form and where its secrets stand."""
    text, spans = "", []
    while form:
        for name, make in _PARTS.items():
            if form.startswith(name):
                part, form = make(rng), form[len(name) :]
                if name in "SP":
                    spans.append((len(text.encode()), len((text + part).encode())))
                break
        else:
            part, form = form[0], form[1:]
        text += part
    return text, spans


_PARTS = {
    # Names in capitals that a form spells out.
    **{name: lambda rng, name=name: name for name in ("PASSWORD", "ACCESS_KEY", "TOKEN", "DB_", "KEY_", "Authorization", "Bearer", "Basic", "Auth", "Token", "Api", "Forgot", "setCredentials", "X-")},
    "UUID": lambda rng: "-".join("".join(rng.choices("0123456789abcdef", k=k)) for k in (8, 4, 4, 4, 12)),
    "CAMEL": lambda rng: "".join(_word(rng).capitalize() for _ in range(rng.randint(2, 5))),
    "WWWW": lambda rng: "".join(_word(rng).lower() for _ in range(rng.randint(2, 4))),
    "DDDD": lambda rng: "".join(rng.choices(string.digits, k=rng.choice([8, 10, 13, 16, 19]))),
    "S": _secret,
    "P": _password,
    "W": _word,
    "D": lambda rng: str(rng.randint(0, 10 ** rng.randint(1, 5))),
    "T": lambda rng: " ".join(_word(rng) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(1, 12))),
}


def labelled_lines(n: int = 4000, seed: int = 13) -> list[tuple[str, list[tuple[int, int]]]]:
    """``n`` lines, each with the byte ranges of its secrets; the same seed gives the same lines."""
    rng = random.Random(seed)
    return [_fill(rng, rng.choice(WITH_SECRETS if rng.random() < 0.3 else WITHOUT)) for _ in range(n)]
