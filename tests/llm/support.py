"""Synthetic data and helpers for the corpus tests."""

import random
import re

from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = (
    "an ble ción de er ha in keit la ment nd or que re sch th un ver wh é".split()
)


def generate_text(seed, n_words):
    """Generate a list of random words that is unlikely to contain a repeated 5-gram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def sentences(seed, n_words):
    words = generate_text(seed, n_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Leading and TRAILING  space\n",
    "no\u00a0break\u2003space\x1cÉcole İstanbul ΟΔΟΣ e\u0301 \u0301x 日本語 🙂🙂 \x00",
    "a\n\na\n \n \na \na\r\na\r\n#*$%&|<>",
    "x" * 5000,
    "again " * 300,
]


def reference_split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: F.lit("mine") for name in names})


def evaluate_struct_column(spark, texts, column):
    """Evaluate a struct column for each text and return the values in input order."""
    return [
        row[1]
        for row in sorted(
            make_documents_df(spark, texts).select("doc_id", column).collect()
        )
    ]


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
