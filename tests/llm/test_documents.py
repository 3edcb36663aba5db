"""Operations on documents, compared with plain Python over small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from kontor.llm import exact_dedup, line_templates, mixing, near_dedup, packing, repeated_passages, token_files, toxicity
from kontor.llm.tokenizing import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, _id long"


def _rows():
    """Made-up texts: copies, near copies, shared passages, repeated words, odd white space, empty and null texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 200, 1500]))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    texts += [texts[1], texts[1].replace(" ", "\n\t "), texts[3] + " end", texts[2] + "\n" + passage, passage + " " + texts[5]]
    texts += ["a " * 70, None, "", " \n ", None, "</turn> <|endoftext|> x   y \n z", "one", "one"]
    texts += [f"Licence {i} of this text\n{texts[i]}" for i in range(12)]
    return [(3 * i - 20, t, [None, "b", "a", "ü", ""][i % 5], "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(ids, edges):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_chunks_follow_the_content(spark):
    text = "".join(f"Sentence{i}isHere.{'ABZ'[i % 3]}" for i in range(900)) + "x" * 9000
    df = spark.createDataFrame([(1, text), (2, "New.Start" + text)], "doc_id long, text string")
    one, two = (r["chunks"] for r in exact_dedup.chunk_recipes(df).orderBy("doc_id").collect())
    assert len({c["id"] for c in one} & {c["id"] for c in two}) > 0.9 * len({c["id"] for c in one})


def test_documents_sharing_an_ambiguous_identifier_are_told_apart(spark, docs, monkeypatch):
    want = sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()))
    constant = lambda *cols: exact_dedup.F.length(cols[0]).cast("long")
    monkeypatch.setattr(exact_dedup.F, "xxhash64", constant)  # many chunks share an identifier now
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        sets[i] = {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = near_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == _components(sets, edges)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_buckets_give_the_same_groups(docs, monkeypatch):
    want = sorted(map(tuple, near_dedup.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 1)
    monkeypatch.setattr(near_dedup, "TILE", 2)
    assert sorted(map(tuple, near_dedup.near_duplicates(docs).collect())) == want


def test_near_duplicates_that_repeat_a_passage(spark):
    rng, texts = random.Random(8), []
    for _ in range(100):
        words = [f"w{rng.getrandbits(40)}" for _ in range(200)]
        passage, rest = words[:60], words[60:]
        texts += [" ".join(words), " ".join(passage * 50 + rest[:-10])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert all(r["group_id"] == r["doc_id"] // 2 * 2 for r in near_dedup.near_duplicates(docs).collect())


def test_short_texts_with_four_of_five_shingles_in_common(spark):
    rng, texts = random.Random(9), []
    for _ in range(400):
        words = [f"w{rng.getrandbits(40)}" for _ in range(9)]
        texts += [" ".join(words), " ".join(words[:8])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert all(r["group_id"] == r["doc_id"] // 2 * 2 for r in near_dedup.near_duplicates(docs).collect())


def test_rows_with_one_id_give_one_row_each(spark):
    text, other = _sentence(1), _sentence(2)
    docs = spark.createDataFrame([(3, text)] * 3 + [(2, text), (5, other), (5, text), (7, None), (7, None)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["group_id"], r["kept"]) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(2, 2, True)] + [(3, 2, False)] * 3 + [(5, 2, False)] * 2 + [(7, 7, True)] * 2


def test_strays_in_a_large_bucket_are_compared_with_all_of_it(spark, monkeypatch):
    """Near copies of one text in two groups, which only a few documents between them link."""
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 4)
    monkeypatch.setattr(near_dedup, "TILE", 16)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[k:] + [f"own{i}"]) for k in (0, 40, 80) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert {r["group_id"] for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_repeated_passages(docs, rows, empty):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = WORD.findall(text or "")
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k: k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeated_passages(docs).collect()} == want
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_recurring_lines(docs, rows, empty):
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    for i, text, *_ in rows:
        licence = (text or "").startswith("Licence ")
        assert found[i]["text"] == (text.partition("\n")[2] if licence else text)
        assert found[i]["n_removed"] == licence
    assert {r[0] for r in line_templates.recurring_lines(docs).select("template").collect()} == {"Licence <*> of this text"}
    assert line_templates.drop_recurring_lines(empty).count() == 0


def _left(spark, texts):
    """The texts, by id, that keep a line."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"] for r in line_templates.drop_recurring_lines(docs).collect() if r["text"]}


@pytest.mark.parametrize("n", [300, 10_000])
def test_fields_are_found_at_any_number_of_documents(spark, n):
    rng = random.Random(n)  # made-up log lines
    logins = [f"User {rng.randrange(100)} logged in from host {rng.randrange(100)} today" for _ in range(n)]
    assert _left(spark, logins + ["User 5 wrote a letter to nobody yesterday"]) == {n}


def test_lines_that_begin_with_an_id_recur(spark):
    rng = random.Random(3)  # made-up request ids
    ids = [f"{rng.choice('abcdef')}{rng.randrange(10)}{rng.getrandbits(64):x}" for _ in range(200)]
    assert _left(spark, [f"req-{i} page served from cache" for i in ids]) == set()


def test_a_list_in_one_document_stays(spark):
    rows = "\n".join(f"It was {a} of the {b}" for a, b in zip("abcdefghijkl", "mnopqrstuvwx"))
    others = [f"It was x{i} y{i} z{i} v{i}" for i in range(12)]  # they share the opening words only
    assert _left(spark, [rows, *others]) == set(range(13))
    docs = spark.createDataFrame([(0, rows), *enumerate(others, 1)], "doc_id long, text string")
    assert line_templates.recurring_lines(docs).count() == 0


def test_mix_meets_its_targets(docs, rows, empty):
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    mix = {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}
    taken = defaultdict(int)
    for i, text, source, *_ in rows:
        assert mix[i]["size"] == len(WORD.findall(text or "")) and 0 <= mix[i]["taken"] <= 2 * mix[i]["size"]
        assert mix[i]["target"] == pytest.approx(target[source])
        taken[source] += mix[i]["taken"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in order)
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert sum(len(WORD.findall(r["text"] or "")) for r in out.collect()) == sum(taken.values())
    assert mixing.mix_sources(empty).count() == 0


@pytest.fixture(scope="module")
def token_ids(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}


def _bytes(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_token_files_round_trip(spark, docs, token_ids, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), default_tokenizer())
    found, start = {r["doc_id"]: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}, 0
    for i in sorted(token_ids):
        ids = token_ids[i] + [token_files.END_ID]
        r = found[i]
        assert (r["start"], r["n_tokens"], r["ids_crc32"], bytes(r["ids"])) == (start, len(ids), zlib.crc32(_bytes(ids)), _bytes(ids))
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), default_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_token_once(docs, token_ids, empty):
    pieces, placed = packing.pack_documents(docs, default_tokenizer())
    ids = {(r["doc_id"], r["start"]): bytes(r["ids"]) for r in pieces.collect()}
    rows = placed.collect()
    for i, want in token_ids.items():
        assert b"".join(ids[k] for k in sorted(k for k in ids if k[0] == i)) == _bytes(want + [packing.END_ID])
    assert len(rows) == len(ids)
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 1024 and len(filled) <= sum(filled.values()) / 1024 * 1.05 + 1
    sequences = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequences(pieces, placed).collect()}
    assert sequences == {i: n if n & (n - 1) == 0 else 1024 for i, n in filled.items()}
    assert packing.pack_documents(empty, default_tokenizer())[1].count() == 0


def _trained_on(spark, rows, folder):
    """How often each text of made-up rows of ``doc_id, text`` is in the sequences that the pipeline returns."""
    from tokenizers import Tokenizer

    spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(1, 9)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    tokenizer, times = Tokenizer.from_file(default_tokenizer()), defaultdict(int)
    for r in corpus_pipeline.run(spark, str(folder)).collect():
        ids = np.frombuffer(r["ids"], dtype="<u4")
        for part in np.split(ids, np.flatnonzero(ids == packing.END_ID) + 1):
            times[tokenizer.decode(part[:-1].tolist())] += 1 if len(part) else 0
    return times


def _sentence(i):
    return " ".join(f"word{i}x{k}" for k in range(12))


def test_pipeline_ends_with_the_ids_of_repeated_documents(spark, tmp_path):
    times = _trained_on(spark, [(i, _sentence(i)) for i in range(1, 21)], tmp_path)
    assert all(times[_sentence(i)] in (1, 2) for i in range(1, 21))
    assert sum(times[_sentence(i)] for i in range(1, 21)) == 30  # the mix takes one and a half times the words


def test_pipeline_keeps_documents_without_labels(spark, tmp_path):
    times = _trained_on(spark, [(i, _sentence(i)) for i in range(20, 31)], tmp_path)
    assert all(times[_sentence(i)] for i in range(20, 31))


def test_pipeline_keeps_one_row_of_each_text_whatever_the_ids(spark, tmp_path):
    rows = [(i, _sentence(i)) for i in range(1, 9)]
    rows += [(9, _sentence(9))] * 4 + [(10, _sentence(1)), (10, _sentence(10)), (None, _sentence(11)), (None, _sentence(12)), (None, None)]
    times = _trained_on(spark, rows, tmp_path)
    assert all(times[_sentence(i)] in (1, 2) for i in range(1, 13))
    assert sum(times[_sentence(i)] for i in range(1, 13)) == 18


def test_toxicity_finds_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in toxicity.score_corpus(spark, base).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    hits = sum(r["predicted"] and labels[r["doc_id"]] for r in rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert hits >= 0.7 * sum(labels[r["doc_id"]] for r in rows)
    assert hits >= 0.75 * sum(r["predicted"] for r in rows)


def test_toxicity_without_labels(docs, spark, empty):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(empty, none).count() == 0
    one = spark.createDataFrame([(1, 0), (4, None), (7, 0)], "doc_id long, toxic int")
    for labels in (one, none, spark.createDataFrame([(1, 1)], one.schema)):
        kept = toxicity.drop_toxic(docs, labels)
        assert kept.columns == docs.columns and kept.count() == docs.count()


def test_long_and_repeated_documents_train_the_toxicity_model(spark):
    """Made-up texts of over 10,000 characters, of which the toxic ones hold one telling word; one row is repeated often."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiounrst", k=5)) for _ in range(300)]
    texts = [" ".join([*rng.choices(words, k=2500), *(["zzgrrk"] if i % 3 == 0 else [])]) for i in range(90)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(0, 1)] * 200, "doc_id long, toxic int")
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()} == {i for i in range(90) if i % 3}


def test_recurring_lines_of_repeated_and_missing_ids(spark):
    words = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge".split()
    own = [f"{w} stands alone here" for w in words]
    rows = [(None if i < 3 else 7, f"Shared notice of the made up archive\n{text}") for i, text in enumerate(own)]
    rows += [rows[0], rows[5], rows[5], (7, None), (None, ""), (8, own[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["n_removed"], r["text"]) for r in line_templates.drop_recurring_lines(docs).collect()]
    want = [(i, int("\n" in (text or "")), text and text.split("\n")[-1]) for i, text in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
