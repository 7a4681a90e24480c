"""Synthetic documents for the tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import length, lit

# Column names that the operators also use internally, included to catch name collisions.
CONFLICTING_COLUMNS = "doc_order doc_hash document key n start end line host kept removed spans fingerprint words changed".split()

_SYLLABLES = "ba do fi gu ka le mo nu pa re si to vé wa zü".split()
FOOTER = "Follow us for more stories like this one, page 17"


def generate_text(seed, n_words):
    """Generate deterministic pseudo-words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Build ``(doc_id, text, source)`` rows with duplicates, shared lines, nulls, repetition and extreme lengths."""
    passage = generate_text("passage", 70)
    rows = [
        (n, f"{generate_text(n, 40)}\n{generate_text(-n, 30)}\n{FOOTER}", "big")
        for n in range(1, 25)
    ]
    rows += [
        (
            30 + n,
            f"{generate_text(30 + n, 25 + n)} {passage} {generate_text(60 + n, 9)}",
            f"host{n % 2}",
        )
        for n in range(8)
    ]
    rows += [
        (40 + n, f"{generate_text('copied', 90)}\n{generate_text('too', 20)}", "big")
        for n in range(9)
    ]
    rows += [
        (
            50 + n,
            f"{generate_text('near', 300)} {'ab'[n % 2] * n}\n{generate_text('tail', 200)}",
            None,
        )
        for n in range(6)
    ]
    rows += [
        (60, None, None),
        (61, "", "big"),
        (62, " \t\n\x0b\x0c\r ", "big"),
        (63, "one", "big"),
        (64, "A b", ""),
    ]
    rows += [
        (65, "a" * 700, "big"),
        (66, "la di " * 300, "big"),
        (67, "\0" * 130 + "x" + "\0" * 110, "big"),
    ]
    rows += [(68, "Grüße 漢字。😀 İK\u00a0\u2003 x\x1cy #*$%&|<> " * 12, "big")]
    rows += [(-5, "\n\nsame\nsame\n\n same\r\n", "big")]
    rows += [(70, generate_text("twice", 80), "big")] * 3 + [
        (71, generate_text("one", 60), "big"),
        (71, generate_text("other", 60), "big"),
    ]
    rows += [
        (None, generate_text("nameless", 60), "big"),
        (None, rows[0][1], "big"),
        (None, None, None),
    ]
    rows += [
        (
            2**62,
            "\n".join(generate_text(f"long{n % 290}", 100) for n in range(300)),
            "big",
        )
    ]
    return rows


def make_docs_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "source": pa.array(
                [row[2] if len(row) > 2 else "host" for row in rows], pa.string()
            ),
        }
    )
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({"n_chars": length("text").cast("long"), **extra_columns})
    )


def sort_distinct_docs(rows):
    """Return distinct ``(doc_id, text)`` pairs sorted by ID, nulls last. No test depends on the order within an ID."""
    return sorted(
        dict.fromkeys(row[:2] for row in rows),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
