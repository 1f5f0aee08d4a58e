"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweir.llm.inputs import CORPUS_SCHEMAS
from riskweir.operators.frames import create_local_df
from riskweir.sources.inputs import input_path
from tests.support import write_rows

VOCABULARY = [
    "".join(letters) for letters in product("bdgklmnprst", "aeiouéü", repeat=2)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "no\u00a0break\x1cand\x00nul",
    "x" * 3_000,
    "ab " * 400,
    "𝔘𝔫𝔦 🙂 漢字 " * 30,
    "# * $ % & | < >\n\n# * $ % & | < >\n \n \n",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random edits, each replacing, deleting or duplicating a word."""
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[rng.choice(VOCABULARY)], [], [words[i]] * 2])
    return " ".join(words)


def generate_texts_with_duplicates(seed: int) -> list[str | None]:
    """Generate texts with exact and near duplicates, internal repeats and a widely shared passage."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    base = generate_text(rng, 300)
    repeated = generate_text(rng, 45)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        f"{repeated}\n{generate_text(rng, 9)}  {repeated}",
    ]
    texts += [generate_text(rng, 30_000) + base]
    texts += [apply_random_edits(rng, base, n_edits) for n_edits in range(1, 16)]
    texts += [
        f"{generate_text(rng, n % 7)} {passage}\t{generate_text(rng, n % 11)}"
        for n in range(50)
    ]
    excerpts = [" ".join(base.split()[n : 2 * n + 5]) for n in range(10, 50)]
    texts += [
        f"{generate_text(rng, n)} {excerpt} z{n}" for n, excerpt in enumerate(excerpts)
    ]
    texts += [f"{generate_text(rng, n)}\n" * (2 + 50 // n) for n in range(1, 30)]
    texts += [generate_text(rng, rng.randrange(120)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def write_table(data_dir: str, name: str, rows: Sequence[Sequence]) -> None:
    write_rows(
        input_path(data_dir, name), StructType.fromDDL(CORPUS_SCHEMAS[name]), rows
    )


def collect_sorted(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by the first column."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()
