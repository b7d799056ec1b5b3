"""Small made-up documents and plain Python versions of what the operators compute."""

import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, region string, root string"


def prose(rng, n):
    """Made-up text of ``n`` random words."""
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


def frame(spark, texts):
    """Documents with odd extra columns whose names clash with inner ones."""
    rows = [(i, t, "en", f"s{i % 3}" if (i or 0) % 5 else None, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def lowered(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text):
    w = lowered(text)
    return {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()
