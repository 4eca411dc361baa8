"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstrata.sources.literal import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """KEY _key times number judged size row node ids start offset length fingerprint component
    component_id measured failures kept verdict score payload file position draw origin rank vector folder own
    digest _salt _piece""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "12 34 ... !!",
    "no break line\u0085next   gap　　 wide",
    "ÉCOLE école İstanbul ΟΔΟΣ. straße, é ́ Ǆ",
    "日本語の文章。 空白なし 😀😀, 𝒳\x00nul",
    "it's  don't\n\n\nwe'll\r\n  indented\ttab.'s ,a.b,c... 3.14, x \n",
    "<|endoftext|> inside <|startoftext|>",
    "# ## a#b $5 100% x&y a|b <tag> *",
    "x" * 30_000,
]


def generate_text(seed, num_words, vocabulary=400):
    """Generate deterministic lines of nonsense words."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(vocabulary) for _ in range(num_words)]
    words = [
        "".join("ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(n))
        for n in word_ids
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return (doc_id, text) rows with edge-case and very long texts, null and duplicate ids, and a duplicate row."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 60_000),
                *(generate_text(seed, 30 + 40 * seed) for seed in range(1, 12)),
            ]
        )
    )
    edge_case_id_rows = [
        (rows[-2][0], generate_text(50, 90)),
        (None, generate_text(51, 70)),
        (None, None),
        (-(2**63), generate_text(52, 25)),
    ]
    return [*rows, rows[-1], *edge_case_id_rows]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns whose names conflict with the operators' columns."""
    return with_conflicting_columns(literal_table(spark, rows, schema)).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def make_reference_encoder(encoding):
    """Return a function that encodes a full text directly with the tokenizers library and appends the end token."""
    tokenizer = Tokenizer.from_str(encoding.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        encoding.end_id,
    ]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def reference_component_ids(ids, adjacency):
    """Return the smallest non-null id in each row's connected component, given a symmetric boolean adjacency matrix."""
    labels = np.arange(len(ids))
    while not np.array_equal(
        labels,
        updated := np.minimum(
            labels, np.where(adjacency, labels, len(ids)).min(axis=1)
        ),
    ):
        labels = updated
    min_id_by_label = {}
    for label, row_id in zip(labels, ids):
        if row_id is not None:
            min_id_by_label[label] = min(row_id, min_id_by_label.get(label, row_id))
    return [min_id_by_label.get(label) for label in labels]
