"""Small test corpora. All texts are synthetic, including the low-quality and toxic ones."""

import random
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th er an re on in at nd st ea ou ing".split(),
    "de": "sch ung ein ber keit ö ge ich au tz".split(),
    "fr": "eau é que oi ment ier è aux ç ell".split(),
    "es": "ción ñ ado ez os ll rr ja í ue".split(),
}


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return make_df(spark, SCHEMA, docs).repartition(3, "doc_id")


def make_docs(
    texts: Iterable[str | None], start_id: int = 0, **fields: str | None
) -> list[Doc]:
    return [Doc(doc_id, text, **fields) for doc_id, text in enumerate(texts, start_id)]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


# Nulls in every column, blank and very long texts, unusual characters, duplicate ids and duplicate rows.
EDGE_CASE_DOCS = [
    Doc(901, None, None, None),
    Doc(902, ""),
    Doc(903, " \t\r\n\x0b\x0c"),
    Doc(None, generate_text("no id", 60)),
    Doc(None, generate_text("no id either", 60), "de", None),
    Doc(904, generate_text("repeated row", 60), None),
    Doc(904, generate_text("repeated row", 60), None),
    Doc(905, generate_text("shared id", 60)),
    Doc(905, generate_text("shared id, other text", 60)),
    Doc(-906, "İSTANBUL É ẞ \U0001f600 a\u00a0b c\u2028d e\x85f \x00 \x1c 漢字"),
    Doc(907, generate_text("very long", 60_000)),
    Doc(2**63 - 1, "x" * 20_000),
]
