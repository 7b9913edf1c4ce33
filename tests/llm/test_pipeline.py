"""The whole way from documents to packed sequences, on made-up documents."""

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents():
    rng = random.Random(2)
    calm, angry = "river garden window letter summer quiet table evening walk bread".split(), "vile scum hateful filth stupid rotten trash".split()
    prose = lambda words, n: "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(n))
    texts = {i: prose(calm, 6) for i in range(60)} | {100 + i: prose(calm + 3 * angry, 4) for i in range(40)}
    texts[200] = texts[3]  # a copy
    texts[201] = texts[4].replace("\n", " ") + " changed"  # a near copy in one line
    texts[202] = texts[5].replace("\n", " ") + " and more"
    texts[203] = texts[202] + " still"
    texts[204] = prose(calm, 2) + '\nset password = "hunter2x9" and go'
    texts |= {205: None, 206: ""}
    return texts


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", None, len(text or "")) for i, text in _documents().items()]
    rows.append(rows[7])  # a repeated row
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(100 <= i < 200)) for i in _documents() if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_what_each_stage_removes_is_gone(packed):
    texts, kept = _documents(), {r.doc_id for r in packed}
    assert not kept & set(range(100, 200))  # toxic
    assert not kept & {200, 205, 206}  # a copy has no line of its own left
    assert not kept & {201, 202, 203}  # near copies of 4 and 5
    assert set(range(60)) <= kept
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: tokenizer.decode(r.ids[:-1]) for r in packed}
    assert found[7] == texts[7]
    assert found[204] == texts[204].replace("hunter2x9", "[removed]")


def test_sequences_are_full_but_for_the_last(packed):
    used = {}
    for row in packed:
        used[row.sequence_id] = used.get(row.sequence_id, 0) + row.length
    assert sorted(used) == list(range(len(used))) and max(used.values()) <= 1024
    assert sum(used.values()) > 0.9 * 1024 * (len(used) - 1)


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    rows = [(i, text, "en", None, len(text or "")) for i, text in _documents().items()]
    documents = spark.createDataFrame(rows, COLUMNS)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, documents, "").schema.simpleString() == documents.schema.simpleString()
        assert stage(spark, documents.limit(0), "").count() == 0
