"""Operators on texts against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random
import re
import tempfile
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from bizlens.llm import near_dedup, packing, quality_classifier, quality_rules, secrets, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, id string"


def sentences(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, a chain of small changes, short, empty, missing and long ones."""
    out: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "ONE two", 6: "one two three", 7: "x" * 5000, 8: "ü é ñ 中 文 😀 ß"}
    base = sentences(1, 120).split()
    for k in range(12):
        changed = base.copy()
        changed[k * 9] = f"new{k}"
        out[20 + k] = " ".join(changed)
        base = changed if k % 2 else base
    out |= {40 + k: sentences(2, 80) for k in range(6)}
    out |= {60 + k: sentences(100 + k, 60 + 10 * k) for k in range(20)}
    out[90] = sentences(3, 30_000)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", "other") for i, t in texts.items()], DOCS)


def shingles(text: str | None) -> set:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    size = min(5, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert len(set(root.values())) < len(texts) - 10


def test_register_estimates_are_close(texts):
    import pyarrow as pa

    a, b = (" ".join(sentences(5, 900).split()[k : k + 800]) for k in (0, 100))
    x, y = near_dedup.shingle_sets(pa.array([a, b]), 5)
    true = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
    near, used = near_dedup.estimate(near_dedup.registers_of(x)[None], near_dedup.registers_of(y)[None])
    assert abs(near[0] - true) < 5 * near_dedup.standard_error(true, used, np.array([len(x) + len(y)]))[0]


def test_large_buckets_are_compared_in_blocks(spark):
    from bizlens.llm.cells import cells, runs

    rows = spark.range(70).selectExpr("id", "id % 2 AS k")

    def pairs(batches):
        import pyarrow as pa

        for cell in runs(batches, "k"):
            ids, own = cell.column("id").to_pylist(), cell.column("own").to_pylist()
            one = cell.column("lo")[0].as_py() == cell.column("hi")[0].as_py()
            found = [(a, b) for a, x in zip(ids, own) for b, y in zip(ids, own) if a < b and (one or x != y)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    got = [tuple(r) for r in cells(rows, "k", block=10).mapInArrow(pairs, "a long, b long").collect()]
    assert sorted(got) == [(a, b) for a in range(70) for b in range(a + 1, 70) if a % 2 == b % 2]


def test_counts_equal_a_plain_reading(docs, texts):
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    assert got.keys() == texts.keys()
    repeated = "one two three one two three four\nsame line\n\nsame line\n # $ "
    for text, r in [(t, got[i]) for i, t in texts.items()]:
        assert_counts(text, r.asDict())
    import pyarrow as pa

    assert_counts(repeated, {k: int(v[0]) for k, v in quality_rules.text_counts(pa.array([repeated])).items()})


def assert_counts(text: str | None, got: dict):
    words = WORD.findall(text or "")
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen = collections.Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    assert got["n_words"] == len(words)
    assert got["word_chars"] == sum(map(len, words))
    assert got["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
    assert got["n_dup_lines"] == len(lines) - len(set(lines))
    assert got["n_repeat_words"] == len(covered)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rows = [(i, sentences(i, 80 + i % 50), "en", "a", "") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "###" for w in sentences(i, 90).split()), "en", "a", "") for i in range(10)]
    got = {r.doc_id: r.kept for r in quality_rules.quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any(got[i] for i in got if i >= 1000)
    assert sum(got[i] for i in range(400)) >= 398


def test_small_sources_are_judged_by_their_own_texts(spark):
    marked = lambda seed, every: " ".join(w + "##" * (k % every == 0) for k, w in enumerate(sentences(seed, 90).split()))
    rows = [(i, sentences(i, 90), "en", "plain", "") for i in range(600)]
    rows += [(1000 + i, marked(i, 2), "en", "marked", "") for i in range(60)]  # unusual, but alike
    rows += [(2000 + i, sentences(700 + i, 90), "en", "small", "") for i in range(60)] + [(3000, marked(1, 1), "en", "small", "")]
    got = {r.doc_id: r.kept for r in quality_rules.quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i in got if not got[i]] == [3000]


def test_filters_keep_rows_without_ids_and_one_of_repeated_rows(spark):
    rows = [(i if i % 3 else None, sentences(i, 90), "en", "a", "x") for i in range(60)]
    rows += [(7, sentences(500, 90), "en", "a", "another text under the same id")]
    junk = [(None, "word " * 90, "en", "a", "x")]
    docs = spark.createDataFrame(rows + rows[:9] + junk, DOCS)
    texts = lambda df: collections.Counter(r.text for r in df.collect())
    want = collections.Counter(r[1] for r in rows + rows[:9])
    assert texts(quality_classifier.drop_low_quality(docs)) == want
    assert texts(quality_rules.drop_rejected(docs)) == want
    once = near_dedup.drop_near_duplicates(docs)
    assert once.columns == docs.columns and texts(once) == collections.Counter(r[1] for r in rows + junk)


def test_classifier_agrees_with_hand_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = quality_classifier.quality_scores(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = collections.Counter((r.quality, r.kept) for r in scored.join(labels, "doc_id").select("quality", "kept").collect())
    assert counts[1, True] / (counts[1, True] + counts[1, False]) > 0.99
    assert counts[0, False] / (counts[0, True] + counts[0, False]) > 0.95


def test_secrets_in_made_up_texts(spark, tables_dir):
    # all credentials here are invented for this test
    ordinary = " ".join(sentences(i, 400) for i in range(5)) + " the quick-brown-foxes_jump and internationalisation"
    cases = {
        1: 'é Password: "abcDEF123456" end',
        2: "password:secret:abcdefghijklmnop",
        3: "AKIAABCDEFGHIJ1234 AKIA12",
        4: "hash 0123456789abcdef0 and 0123456789abcde",
        5: "key q8Zr+4Lw/Xv2KfTy9PbN7cHs here",
        6: None,
        7: ordinary,
    }
    docs = spark.createDataFrame(list(cases.items()), "doc_id long, text string")
    ratio = secrets.train_ratio(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs, ratio=ratio).collect()}
    assert got[1] == [("assign", 2, 25)]
    assert got[2] == [("random", 16, 32)]  # the pattern's leftmost match has too short a value; the models find the other one
    assert got[3] == [("access", 0, 18)]
    assert got[4] == [("hex", 5, 22)]
    assert got[5] == [("random", 4, 28)]
    assert got[6] == [] and got[7] == []
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, ratio=ratio).collect()}
    assert clean[5] == "key [secret] here" and clean[6] is None and clean[7] == ordinary


def test_secrets_joined_to_words_and_to_other_secrets(spark, tables_dir):
    # all credentials here are invented for this test
    key, words = "q8Zr4LwXv2KfTy9PbN7cHsJd", "reset/account/confirm/customer/another/question/and/continue/with/registration"
    cases = {
        1: (f"é https://x.org/{words}/{key} ok", [key]),
        2: (f"é AKIAABCDEFGHIJ1234/{key}", ["AKIAABCDEFGHIJ1234", key]),
        3: (f"0123456789abcdef-{key}", ["0123456789abcdef", key]),
        4: ("report-0123456789abcdef0123-final", ["0123456789abcdef0123"]),
        5: (f"{key}/{words}/{words}/{key[::-1]}", [key, key[::-1]]),
    }
    docs = spark.createDataFrame([(i, text) for i, (text, _) in cases.items()], "doc_id long, text string")
    ratio = secrets.train_ratio(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(docs, ratio=ratio).collect()}
    assert {i: [text[s.start : s.end] for s in got[i]] for i, (text, _) in cases.items()} == {i: want for i, (_, want) in cases.items()}


def test_program_names_stay_and_long_runs_take_linear_time(spark, tables_dir):
    # all credentials here are invented for this test
    names = "MAX_BUFFER_SIZE_LIMIT CONFIG_NETFILTER_XT_MATCH getElementsByTagNameAndClass AbstractSingletonProxyFactoryBean ERROR_INVALID_HANDLE_STATE"
    keys = ["q8Zr4LwXv2KfTy9PbN7cHsJd", "xKJhQwZpLmRtVbNcYdFgSaEu", "7Gh2kLp9QwErTy5UiOzXc3Vb"]
    run = "".join(random.Random(k).choice(["the-", "and/", "zq8X", "Kw4_"]) for k in range(250_000))
    ratio = secrets.train_ratio(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    found = secrets.spans_of(pa.array([names, *keys]), ratio)
    assert found == [[], *[[(0, len(k), 3)] for k in keys]]
    started = time.process_time()
    secrets.spans_of(pa.array([run]), ratio)
    assert time.process_time() - started < 30


def encoded(name: str, text: str | None, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


ODD_SPACES = ["  two  spaces ", "a b  c", "line\nbreak \n next", "tab\tand \r\n return", "<|endoftext|> a", " é é ́x", "it's we'll I'D 42 4 2", "été&&& mot%%%.\nFin' x2*** ²# ß'' ..."]


def test_pieces_cover_each_text_once_without_padding(spark, texts):
    everything = texts | {200 + k: t for k, t in enumerate(ODD_SPACES)}
    docs = spark.createDataFrame(list(everything.items()), "doc_id long, text string")
    pieces = packing.pack(docs, partitions=3, with_ids=True).collect()
    sequences, parts = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append((p.start, p.ids))
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0
    for i, text in everything.items():
        assert [x for _, ids in sorted(parts[i]) for x in ids] == encoded("word_bpe_49k.json", text, 1).tolist()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_token_files_give_back_every_document(spark, texts):
    everything = texts | {200 + k: t for k, t in enumerate(ODD_SPACES)}
    docs = spark.createDataFrame(list(everything.items()), "doc_id long, text string")
    folder = tempfile.mkdtemp(prefix="ids-")
    files = token_files.write_token_files(docs, folder, partitions=3)
    index = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_index(spark, folder, files).collect()}
    at = 0
    for i in sorted(everything):
        ids = encoded("byte_bpe_50k.json", everything[i], 2)
        assert index[i] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    name = files.orderBy("part").first()["file"]
    with token_files.open_store(folder)[0].open_input_file(f"{folder}/{name}") as source:
        assert token_files.TokenFile(source).find(1).tolist() == [2]


def test_documents_without_ids_come_first(spark):
    docs = spark.createDataFrame([(5, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    folder = tempfile.mkdtemp(prefix="ids-")
    index = token_files.read_token_index(spark, folder, token_files.write_token_files(docs, folder)).collect()
    assert sorted((r.start, r.doc_id) for r in index if r.doc_id) == [(3, 5)] and len(index) == 3


def test_a_damaged_token_file_is_an_error():
    import io

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    writer.add(5, np.arange(100, dtype="<u4").tobytes())
    writer.close()
    good = out.getvalue()
    assert token_files.TokenFile(Source(good)).find(5).tolist() == list(range(100))
    # one byte deliberately changed
    with pytest.raises(Exception, match="damaged|checksum|corrupt|decompress"):
        token_files.TokenFile(Source(good[:20] + bytes([good[20] ^ 1]) + good[21:])).find(5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for run in (near_dedup.near_duplicates, quality_rules.quality_rules, quality_classifier.quality_scores, secrets.find_secrets, packing.pack):
        assert run(none).collect() == []
    folder = tempfile.mkdtemp(prefix="ids-")
    assert token_files.read_token_index(spark, folder, token_files.write_token_files(none, folder)).collect() == []
