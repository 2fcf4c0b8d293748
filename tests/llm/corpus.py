"""Small test corpora. All texts, including the personal data and keys in them, are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shelfpulse.llm.queries import TOKENIZER_FILE, vocabulary_path

Doc = tuple[int | None, str | None] | tuple[int | None, str | None, str | None]

# Names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    "doc",
    "row_key",
    "node",
    "line",
    "spans",
    "kept",
    "score",
    "n_words",
    "shard",
    "offset",
    "a.b",
)

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é")
]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "for", "with"]


def generate_prose(seed: int, n_words: int = 60) -> str:
    """Generate one line of synthetic sentences. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 3 == 2
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for i in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


EDGE_CASE_DOCS: list[Doc] = [
    (-3, None, None),
    (-2, ""),
    (-1, " \t\r\n\n "),
    (None, generate_prose(901)),
    (None, None),
    (900, generate_prose(902), None),
    (901, generate_prose(903)),
    (901, generate_prose(903)),
    (901, generate_prose(904)),
    (902, "One"),
    (903, "﻿Été İstanbul 美😍\x00\x85 no\xa0break  <|endoftext|> it's  \r\n\n\tdone "),
    (2**62, "\n".join(generate_prose(1_000 + line, 100) for line in range(300))),
]


def build_documents_table(docs: Iterable[Doc]) -> pa.Table:
    """Build a documents table from IDs, texts and optional sources, adding a map column and ``CLASHING_NAMES``."""
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns |= {"n_chars": pa.int64(), "tags": pa.map_(pa.string(), pa.string())}
    rows = [
        {"source": "site", **dict(zip(("doc_id", "text", "source"), doc))}
        | {
            "n_chars": None if doc[1] is None else len(doc[1]),
            **dict.fromkeys(CLASHING_NAMES, "mine"),
        }
        for doc in docs
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(columns | dict.fromkeys(CLASHING_NAMES, pa.string()))
    )


def write_documents(data_dir, docs: Sequence[Doc], n_files: int = 3) -> str:
    """Write :func:`build_documents_table` rows round-robin across ``n_files`` files and return the data directory."""
    (data_dir / "documents.parquet").mkdir(parents=True)
    for i in range(n_files):
        pq.write_table(
            build_documents_table(docs[i::n_files]),
            data_dir / "documents.parquet" / f"{i}.parquet",
        )
    return str(data_dir)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Return the result of :func:`build_documents_table` as a DataFrame."""
    return spark.createDataFrame(build_documents_table(docs)).coalesce(2)


def read_generated_docs(data_dir: str) -> list[Doc]:
    """Read the documents from a generated data directory."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def component_ids(
    docs: Sequence[Doc], values: Sequence, is_linked: Callable[..., bool]
) -> list[int | None]:
    """Return the smallest ID in each document's connected component, comparing all pairs of ``values``."""
    components = [{i} for i in range(len(docs))]
    for i in range(len(docs)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(values[i], values[j]):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return [
        min((docs[k][0] for k in component if docs[k][0] is not None), default=None)
        for component in components
    ]


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_file: str = TOKENIZER_FILE
) -> list[list[int]]:
    """Return the token IDs that the ``tokenizers`` library produces for each full text."""
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def has_no_python_udfs(df: DataFrame, capsys) -> bool:
    df.explain()
    return not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
