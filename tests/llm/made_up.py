"""Synthetic test documents. All texts, contact details and malformed markup are fictitious."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er in on an re ed st ing ly wh ea".split(),
    "de": "sch ei ung keit ach ver ge ü ß pf ich tz".split(),
    "fr": "eau é ou ment que ier aux è ç oi elle tre".split(),
}

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "key row rank digest size spans score lang_pred node component_id words start host it _key_hash a.b".split()

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | {name: pa.string() for name in CONFLICTING_COLUMNS}
)


class TextGenerator(random.Random):
    def words(self, n_words, lang="en"):
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.randint(1, 4)))
            for _ in range(n_words)
        ]

    def prose(self, n_words, lang="en"):
        return " ".join(self.words(n_words, lang)) + "."

    def edit(self, text, n_edits):
        words = text.split(" ")
        for pos in self.sample(range(len(words)), n_edits):
            words[pos] = f"x{''.join(self.words(3))}"
        return " ".join(words)


def as_table(rows):
    """Build an Arrow table from dicts or `(doc_id, text)` pairs."""
    rows = [
        row if isinstance(row, dict) else dict(zip(("doc_id", "text"), row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict.fromkeys(CONFLICTING_COLUMNS, "extra") | row for row in rows], SCHEMA
    )


def documents(spark, rows, partitions=3):
    return spark.createDataFrame(as_table(rows)).repartition(partitions)


def write_documents(data_dir, rows, benchmark_texts=()):
    """Write the `documents` table as three Parquet files and the `benchmark` table as one."""
    (data_dir / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            as_table(rows[part::3]), data_dir / "documents.parquet" / f"{part}.parquet"
        )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def make_edge_case_corpus(seed=1):
    """Generate `(doc_id, text)` pairs covering duplicates, shared passages, repeated ids, nulls and extreme texts."""
    generator = TextGenerator(seed)
    passages = [
        generator.prose(n_words, lang)
        for n_words, lang in [(5, "en"), (12, "fr"), (13, "de"), (14, "en"), (70, "fr")]
    ]
    texts = [
        generator.choice([" ", "\n", " \t "]).join(
            generator.choice(
                [generator.choice(passages), generator.prose(generator.randint(1, 40))]
            )
            for _ in range(4)
        )
        for _ in range(40)
    ]
    texts += [generator.edit(text, generator.randint(0, 2)) for text in texts[:15]]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        " \n",
        "a",
        "A",
        "a b",
        "a  b\n",
        "É",
        "é",
        "\0" * 60,
        "\0" * 55,
        "😀" * 20,
        "😀" * 13,
    ]
    texts += [
        "a" * 49,
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab " * 500,
        "b ab " * 9 + "ab " * 20,
        texts[0].upper(),
        "x\xa0y\x85z",
    ]
    long_text = generator.prose(30_000)
    texts += [long_text, f"{passages[4]} {long_text[5000:9000]}", "w" * 70_000]
    generator.shuffle(texts)
    rows = [(3 * index - 20, text) for index, text in enumerate(texts)]
    duplicate_id_text = generator.prose(30)
    null_id_text = generator.prose(30)
    return (
        rows
        + rows[:5]
        + [
            (7000, f"{duplicate_id_text} one"),
            (7000, f"{duplicate_id_text} two"),
            (2**62, duplicate_id_text),
            (None, passages[4]),
            (None, null_id_text),
            (None, f"{null_id_text} too"),
            (None, None),
        ]
    )
