"""Small test corpora. All texts, names and credentials are synthetic."""

from pathlib import Path
from random import Random

import pyarrow
import pyarrow.parquet

DOCUMENTS_SCHEMA = pyarrow.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pyarrow.schema({"doc_id": "int64", "quality": "int32"})

# The operators' intermediate and output column names, used to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key words lines rest windows rank salt digest count size shard slot secrets removed "
    "n_words length ids piece start end offset sequence_id text_hash fingerprint shingle weight "
    "statistics score kept tolerance quality file before n_near"
).split() + ["odd.name", "with space"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "  leading and   trailing\n\n  space  ",
    "no\xa0break\u2003em\u3000wide\x85next \xa0 \u2028 \x1c line \u2003",
    "İstanbul ΟΔΟΣ Straße ǅ ﬁ ÉCOLE e\u0301 \u0301x <\u0338 a<\u0338 한국어 \u1112\u1161\u11ab",
    "it's we'll they'RE 'd ''s x'y don't, 1234 5,6.7 ½ a_b a-b (c) \"d\"",
    "😀 👩‍👩‍👧 𝔘𝔫𝔦 \ufeffmark \ufffd \x00 nul",
    "a<|endoftext|>b <|startoftext|>  <|endoftext|>\n<|ENDOFTEXT|> <|endof",
    "same line\nsame line\n\n\nsame line\r\nsame line\n \n \n",
    "#*$%&|<> " * 60,
    "la " * 300,
    "x" * 3000,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic prose with sentences and line breaks; different seeds share no passage."""
    rng = Random(seed)
    syllables = "the an re in ou st é ción ung ly ble wh sh or".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(word + rng.choice(separators) for word in random_words).strip()


def make_mixed_texts() -> list[str | None]:
    """Build a mixed test corpus.

    Includes edge cases, prose, exact and near duplicates, shared passages, low-quality text,
    secrets and one long document.
    """
    shared_passage = prose(1000, 60)
    return [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 40 + 17 * seed) for seed in range(25)),
        *[prose(3, 91)] * 3,
        prose(2000, 3000),
        prose(2000, 3000) + " extra",
        *(
            f"{prose(100 + n, 90)} {shared_passage}\n{prose(200 + n, 80)}"
            for n in range(4)
        ),
        prose(300).upper().replace(" ", "!! "),
        f'{prose(400)} token = "{"0123abcd" * 5}" {prose(401)}',
        f"{prose(402)} AKIA{'EXAMPLE0' * 2} and {'Made0Up1' * 5} {prose(403)}",
        prose(500, 30_000),
        None,
    ]


def make_documents_table(texts) -> pyarrow.Table:
    """Build a documents table from (id, text) pairs or plain texts.

    Plain texts are assigned non-contiguous ids starting from a negative value.
    """
    pairs = [
        row if isinstance(row, tuple) else (7 * n - 20, row)
        for n, row in enumerate(texts)
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text in pairs
    ]
    Random(0).shuffle(rows)
    return pyarrow.Table.from_pylist(rows, DOCUMENTS_SCHEMA)


def make_documents_df(spark, texts):
    return spark.createDataFrame(make_documents_table(texts)).coalesce(3)


def make_labels_df(spark, pairs):
    rows = [dict(zip(LABELS_SCHEMA.names, pair)) for pair in pairs]
    return spark.createDataFrame(pyarrow.Table.from_pylist(rows, LABELS_SCHEMA))


def with_conflicting_columns(docs):
    """Add each of `CONFLICTING_COLUMNS` with the sentinel value 'mine', plus a map column."""
    return docs.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS tags",
    )


def assert_conflicting_columns_preserved(result, replaced=()):
    row = result.first().asDict()
    assert len(result.columns) == len(row)
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        replaced
    )
    assert row["tags"] == {1: 2}


def write_corpus(corpus_dir: Path, texts, labels=()) -> str:
    pyarrow.parquet.write_table(
        make_documents_table(texts), corpus_dir / "documents.parquet"
    )
    rows = [dict(zip(LABELS_SCHEMA.names, pair)) for pair in labels]
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(rows, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def read_texts(corpus_dir: str) -> dict[int, str]:
    """Return the corpus texts keyed by id in ascending order, with nulls as empty strings."""
    rows = pyarrow.parquet.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def read_labels(corpus_dir: str) -> dict[int, int]:
    rows = pyarrow.parquet.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in rows}
