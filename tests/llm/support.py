"""Helpers that build small corpora for the operator tests. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.sources.files import get_export_path
from tests.support import collect_dicts

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Column names that the operators use internally, plus names that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "value",
    "fields",
    "place",
    "rest",
    "id",
    "node",
    "digest",
    "group",
    "_salt",
    "c0",
    "a.b",
    "`",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \n\t\r\n",
    "x",
    "1984",
    "  Hello,  wörld.\n\tIt's 3.14,done...\r\n",
    "no\u00a0break \u2003 em\u3000wide\x1c\x85 \u2028end",
    "ΟΔΟΣ İ. e\u0301,a \u0301 ǅ ﬁn \u0958.",
    "漢字かな交じり文 🙂👩‍👩‍👧 \x00nul\x00",
    "<|endoftext|> a<|startoftext|>b. <|ENDOFTEXT|> <s> </s> <0x41>",
    "a" * 700,
    " " * 70 + "indented" + " " * 33,
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text, pattern=r"[^\x20\x09-\x0D]+", lower=False):
    text = text or ""
    return re.findall(pattern, text.translate(_ASCII_LOWER) if lower else text)


def generate_words(seed, count, letters=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(seed, word_count=60, letters=string.ascii_lowercase):
    return " ".join(generate_words(seed, word_count, letters))


def make_document(doc_id, text, lang="en", source="s"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts, start=0, **overrides):
    return [
        make_document(doc_id, text, **overrides)
        for doc_id, text in enumerate(texts, start)
    ]


def corpus(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame with a ``serial`` row index and passthrough columns that each hold their own name."""
    table = pa.Table.from_pylist(rows, schema).append_column(
        "serial", pa.array(range(len(rows)), pa.int64())
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def collect_in_order(result_df):
    """Collect an operator's output for a ``corpus`` in input order, asserting passthrough columns are unchanged."""
    rows = sorted(collect_dicts(result_df), key=lambda row: row["serial"])
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def write_corpus(output_dir, **tables):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            get_export_path(str(output_dir), name),
        )
    return str(output_dir)
