"""Jobs built from the operators: layers, analytics variants, SQL models, reports."""
