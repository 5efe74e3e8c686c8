"""Small test corpora and DataFrame helpers. All text is synthetic."""

import random

import pyarrow as pa

from kerbline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path

TOKENIZERS = {
    "byte": get_tokenizer_path(BYTE_TOKENIZER),
    "word": get_tokenizer_path(WORD_TOKENIZER),
}
SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni no ta ti to".split(),
    "bb": "sch und ber lich keit zu ü ß gen ver pf ach".split(),
    "cc": "да не ко ст ов ра ли мы по же ть ся".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row score spans bytes rest node start length task kept fit v part size end".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's 12.5%   isn't it?\n\n\nWe'll see;  they'd   \n go",
    "a b  c   d\x1ce\x85 f\x00g",
    "naïve café é ΟΔΟΣ İstanbul 漢字かな 🙂🙂 ",
    "before<|endoftext|>after <|endoftext|> <|startoftext|><|endoftext",
    "z" * 3000,
]


def random_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def perturb_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows(seed: int = 0) -> list[tuple]:
    """Return (id, text) rows: edge cases, a very long text, duplicate rows, duplicate and null ids."""
    rng = random.Random(seed)
    duplicate_row = (20, random_text(rng, 60))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**40), random_text(rng, 30_000)),
        duplicate_row,
        duplicate_row,
        (20, random_text(rng, 50)),
        (None, random_text(rng, 40)),
        (None, None),
    ]


def frame(spark, rows, **types):
    """Create a DataFrame with the given column types, plus extra columns to expose name collisions."""
    columns = {
        n: pa.array([row[i] for row in rows], t)
        for i, (n, t) in enumerate(types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def make_documents_df(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), text=pa.string())


def sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
