"""Operators on the tokens of texts against plain Python versions, on rows built here (all made up)."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curbside.llm import alignment, fill_in_middle, jobs, token_counts, vocabularies


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts():
    rng = random.Random(3)
    words = ["river", "unbelievable", "été", "的一", "x", "12345", "don't", "🙂", "\n", "  ", "tokenization", "<s>", "ﬁ"]
    long = [" ".join(rng.choices(words, k=60)) for _ in range(25)]
    return [
        None, "", " ", "a", "plain words here", "▁odd", "<|endoftext|> and <|endoftext|>", "tab\tand\r\nline", "a\0b", *long, long[0], long[0],
        "word" * 400, "<P>marked", "的一是不了" * 30,
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(_texts())]
    rows += [rows[12], (None, "a row without an id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, block int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _groups(text, first, second, first_bytes, second_bytes):
    """Groups of ids between shared byte offsets, step by step."""
    if not text:
        return []
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    whole = f" {text}".encode()
    if b"".join(first_bytes[i] for i in a) != whole or b"".join(second_bytes(i) for i in b) != whole:
        return []
    groups, one, two, at_one, at_two = [], [], [], 0, 0
    a, b = list(a), list(b)
    while a or b:
        if at_one <= at_two:
            one.append(a.pop(0))
            at_one += len(first_bytes[one[-1]])
        else:
            two.append(b.pop(0))
            at_two += len(second_bytes(two[-1]))
        if at_one == at_two:
            groups.append((one, two))
            one, two = [], []
    return groups


@pytest.fixture(scope="module")
def expected_alignment():
    first = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))
    letters = {}
    for byte in range(256):  # the byte behind each character of the vocabulary, asked of the tokenizer's decoder
        letters[vocabularies_character(byte)] = byte
    first_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in first.get_vocab().items()}

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()

    texts = [*_texts(), _texts()[12], "a row without an id"]
    groups = [_groups(text, first, second, first_bytes, second_bytes) for text in texts]
    links = [Counter((a, b) for one, two in some for a in one for b in two) for some in groups]
    documents = Counter(pair for some in links for pair in some)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rows = Counter()
    for i, (some, linked) in enumerate(zip(groups, links)):
        doc = None if i == len(texts) - 1 else 12 if i == len(texts) - 2 else i
        written = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in some)
        rows[(
            doc, sum(len(one) for one, _ in some), sum(len(two) for _, two in some), len(some), sum(linked.values()),
            sum(n for pair, n in linked.items() if documents[pair] == highest[pair[0]]), sum(n * documents[pair] for pair, n in linked.items()), written,
        )] += 1
    return rows, documents


def vocabularies_character(byte):
    """Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    return chr(byte) if byte in plain else chr(256 + [b for b in range(256) if b not in plain].index(byte))


@pytest.mark.parametrize("settings", [{}, {"BLOCK_BYTES": 200, "FAN_IN": 3, "WIDE_GROUP": 2}])
def test_alignment_counts_links_over_the_corpus(documents, expected_alignment, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(alignment, name, value)
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    rows, pairs = expected_alignment
    got = Counter(map(tuple, alignment.align_tokenizers(documents, *paths).collect()))
    assert got == rows
    digests = {r.groups for r in alignment.align_tokenizers(documents, *paths, digest_groups=True).collect()}
    assert digests == {row[-1] and hashlib.sha256(row[-1].encode()).hexdigest() for row in rows}


def test_merged_runs_hold_the_number_of_documents_of_each_pair(documents, expected_alignment, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 300)
    blocks = alignment.store_blocks(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), 5)
    runs = blocks.selectExpr("block", "inline(runs)").select("part", "block", "pairs")
    totals = alignment.merge_runs(runs, blocks.count())
    assert totals.count() <= 5
    assert {(r.first_id, r.second_id): r.documents for r in alignment.pair_counts(totals).collect()} == dict(expected_alignment[1])


def test_alignment_of_no_documents(empty):
    assert alignment.align_tokenizers(empty, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts(spark, documents, empty, tmp_path, name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=_tokenizer(name))
        count = lambda text: len(model.encode(text))
    else:
        tokenizer = Tokenizer.from_file(_tokenizer(name))
        tokenizer.no_truncation()
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = [*enumerate(_texts()), (12, _texts()[12]), (None, "a row without an id")]
    expected = Counter((i, len((text or "").encode()), count(text or "")) for i, text in texts)
    got = token_counts.count_tokens(documents, _tokenizer(name), str(tmp_path))
    assert Counter(map(tuple, got.collect())) == expected
    assert token_counts.count_tokens(empty, _tokenizer(name), str(tmp_path)).count() == 0


def test_only_new_texts_are_encoded(spark, documents, tmp_path, monkeypatch):
    path, encoded = _tokenizer("byte_bpe_50k.json"), []
    encode = token_counts.encode_counts

    def watched(texts, tokenizer_path):
        encoded.append(texts.count())
        return encode(texts, tokenizer_path)

    monkeypatch.setattr(token_counts, "encode_counts", watched)
    before = Counter(map(tuple, token_counts.count_tokens(documents, path, str(tmp_path)).collect()))
    more = documents.select("doc_id", "text").union(spark.createDataFrame([(900, "never seen before"), (901, "never seen before")]))
    after = Counter(map(tuple, token_counts.count_tokens(more, path, str(tmp_path)).collect()))
    assert encoded == [len({text or "" for text in _texts()}) + 1, 1]
    assert {doc: n for doc, _, n in (after - before)} == {900: 3, 901: 3}
    # Another tokenizer shares nothing.
    token_counts.count_tokens(documents, _tokenizer("piece_bpe_32k.model"), str(tmp_path))
    assert encoded[-1] == encoded[0]


def test_white_space_of_any_length_is_encoded():
    vocabulary = vocabularies.load(_tokenizer("byte_bpe_50k.json"))
    assert len(vocabulary.encode("a" + " " * 1_000_000 + "b", special=True)) == 1_000_001


@pytest.mark.parametrize("text", ["", "a", "  ", "word", "two words", "é" * 70_000, "ab " * 60_000, "a1" * 40_000 + "z" * 70_000 + "的" * 9_000])
def test_boundaries_are_found_in_every_kind_of_container(text):
    ends = np.cumsum([0] + [len(unit) for unit in re.findall(r"[A-Za-z]+|[^A-Za-z]", text)])
    found = fill_in_middle.unit_boundaries(text)
    assert len(found) == len(ends)
    for nth in {0, len(ends) - 1, *random.Random(1).choices(range(len(ends)), k=300)}:
        assert found.select(nth) == ends[nth]


def test_sparse_and_dense_sets():
    rng = np.random.default_rng(4)
    for positions in (rng.choice(1_000_000, 500, replace=False), rng.choice(300_000, 150_000, replace=False), np.arange(5, 200_005)):
        positions = np.sort(positions)
        found = fill_in_middle.BoundarySet(positions)
        assert [found.select(n) for n in range(0, len(positions), 97)] == positions[::97].tolist()


def test_middles_move_and_come_back(documents, empty):
    source = [*enumerate(_texts()), (12, _texts()[12]), (None, "a row without an id")]
    expected = Counter()
    for doc, text in source:
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
        h = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected[(doc, len(units), "plain", None, None, text)] += 1
        elif h[3] % 100 < 20:
            expected[(doc, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")] += 1
        else:
            expected[(doc, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")] += 1
    got = fill_in_middle.rearrange(documents)
    assert Counter(map(tuple, got.collect())) == expected
    assert {row[2] for row in expected} == {"plain", "spm", "psm"}
    restored = got.select("doc_id", fill_in_middle.restore().alias("text")).collect()
    assert Counter(map(tuple, restored)) == Counter((doc, text or "") for doc, text in source)
    assert fill_in_middle.rearrange(empty).count() == 0


def test_jobs_cover_all_documents(spark, sf001):
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    counts = jobs.token_counts_per_document(spark, sf001)
    assert counts.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"] and counts.count() == n
    digests = jobs.fill_in_middle_digests(spark, sf001)
    assert digests.filter("form = 'plain' AND output_sha256 = restored_sha256 OR form <> 'plain' AND output_sha256 <> restored_sha256").count() == n
    aligned = jobs.aligned_tokens(spark, sf001).collect()
    assert len(aligned) == n and aligned[0].__fields__[-1] == "groups_sha256"
