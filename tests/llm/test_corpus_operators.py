"""Corpus operators on small invented rows, against plain Python; nulls, empty texts, repeats and empty tables included."""

from __future__ import annotations

import gc
import gzip
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clotwatch.llm import jaccard, language_model, leaks, packing, repeats, shards, spotsigs, toxicity, urls, warc
from clotwatch.llm.words import word_hashes

SCHEMA = "doc_id long, text string, rank string, n long"


def _words(rng: random.Random, n: int, kinds: int = 300) -> str:
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts with copies, edited copies and shared passages, beside odd rows."""
    rng = random.Random(5)
    base = [_words(rng, rng.randint(1, 260)) for _ in range(40)]
    shared = _words(rng, 70)
    made = [*base, base[3], base[3], base[7] + " tail", f"{base[9]}\t{shared}", f"{shared}\n {base[11]}"]
    for i in (1, 5, 20):
        words = base[i].split()
        words[len(words) // 2] = "edited"
        made.append(" ".join(words))
    made += ["", " \n ", None, None, "one", "ONE", "ü  é\x0bß", _words(rng, 3000)]
    rows = [(i, t, "own column", 7) for i, t in enumerate(made)]
    return [*rows, rows[3], (None, base[7], None, None)]


def test_repeated_windows_go_from_later_documents(spark, texts):
    size, first, expected = 8, {}, Counter()
    ranked = [(2**63 - 1 if d is None else d, (t or "").encode().split()) for d, t, *_ in texts]
    for rank, words in ranked:
        for i in range(len(words) - size + 1):
            key = tuple(words[i : i + size])
            first[key] = min(first.get(key, rank), rank)
    for rank, words in ranked:
        cut = {j for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < rank for j in range(i, i + size)}
        expected[rank, b" ".join(w for i, w in enumerate(words) if i not in cut).decode(), len(cut)] += 1
    found = repeats.remove_repeats(spark.createDataFrame(texts, SCHEMA), size).collect()
    joined = lambda t: b" ".join((t or "").encode().split()).decode()
    assert Counter((2**63 - 1 if r.doc_id is None else r.doc_id, joined(r.text), r._n_removed) for r in found) == expected
    assert {(r.doc_id, r.text) for r in found if not r._n_removed} <= {(d, t) for d, t, *_ in texts}
    assert sum(r._n_removed for r in found) > 300
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_keep_their_layout_around_removed_passages(spark):
    passage = "a b\n  c d"
    made = [
        f"x\n\n{passage}\n", f"def f():\n    one\t {passage}\n    two  \n", f"four\n\n{passage} five\n\tsix", f"{passage}  seven\n",
        f"eight {passage}\n", "  clean\n\n\ttext \n", f" {passage}", None,
    ]
    kept = [made[0], "def f():\n    one\n    two  \n", "four\n\nfive\n\tsix", "seven\n", "eight\n", made[5], "", None]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), 4).collect()
    assert [r.text for r in sorted(found)] == kept


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_linked_documents_form_exact_components(spark, texts, size, percent):
    rng = random.Random(9)
    rows, chain = [r for r in texts if r[0] is not None], _words(rng, 120).split()
    for i in range(30):  # each differs a little from the one before, the last a lot from the first
        chain[rng.randrange(120)] = f"new{i}"
        rows.append((1000 - i, " ".join(chain), None, None))
    sets, parent = defaultdict(set), {}
    for d, t, *_ in rows:
        words = (t or "").lower().split() if t != "ü  é\x0bß" else t.split()
        sets[d] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        parent[d] = d

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = jaccard.linked_documents(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(sets[d]), root(d)) for d in sets}


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_barely_linked_sets_share_a_band_key(percent):
    rng, classes, pairs = np.random.default_rng(percent), jaccard._Classes(percent), 0
    for size in np.exp(rng.uniform(0, 7, 1500)).astype(int).tolist():
        other = int(rng.integers(size, classes.partner(size) + 1))
        shared = -(-percent * (size + other) // (100 + percent))
        if shared > size or shared == other:
            continue
        pool = rng.integers(0, 1 << 64, size + other - shared, dtype=np.uint64)
        a, b = np.sort(pool[:size]), np.sort(np.concatenate([pool[:shared], pool[size:]]))
        assert len(np.intersect1d(jaccard.band_keys(a, classes), jaccard.band_keys(b, classes)))
        pairs += 1
    assert pairs > 300


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_barely_linked_sets_share_several_band_keys_in_any_order(percent):
    rng = np.random.default_rng(percent)
    classes = jaccard._Classes(percent, rng.integers(0, 50, 1 << jaccard._COUNT_BITS).astype(np.uint16))
    for size in [*range(1, 12), *rng.integers(12, 900, 300).tolist()]:
        for other in {size, size + 1, classes.partner(size)}:
            shared = -(-percent * (size + other) // (100 + percent))
            if shared > size or shared == other:
                continue
            pool = rng.integers(0, 1 << 64, size + other - shared, dtype=np.uint64)
            a, b = np.sort(pool[:size]), np.sort(np.concatenate([pool[:shared], pool[size:]]))
            assert len(np.intersect1d(jaccard.band_keys(a, classes), jaccard.band_keys(b, classes))) >= jaccard._SHARED


def test_a_phrase_in_all_texts_gives_them_no_common_band_key(spark):
    rng, phrase = np.random.default_rng(3), " ".join(f"same{i}" for i in range(12))
    texts = [" ".join([*(f"w{i}" for i in rng.integers(0, 10**9, 60)), phrase]) for _ in range(40)]
    classes = jaccard._Classes(80, jaccard._commonness(spark.createDataFrame([(t,) for t in texts], "text string"), 5))
    keys = [jaccard.band_keys(jaccard.shingles(w, 5), classes) for w in word_hashes(pa.array(texts), lower=True)]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys)) > 0


def test_rows_without_ids_have_no_component_of_their_own(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, None), (4, "x y")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in jaccard.linked_documents(rows).collect()} == {(None, None), (4, 4)}
    assert jaccard.linked_documents(rows.limit(0)).count() == 0


def test_packed_pieces_cover_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [r for r in texts if r[0] is not None and r != texts[3]] + [texts[3]]
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), path, length=64, step=4).collect()
    ids = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for d, t, *_ in rows}
    sequences, pieces = defaultdict(list), defaultdict(set)
    for r in found:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].add((r.start, r.length))
    assert all(sum(n for _, n in pieces[d]) == len(ids[d]) for d in ids)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 64
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_new_words_are_put_together_from_known_parts():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode("a river and a stone")
    asked, tokens = [], encoder._tokens
    encoder._tokens = lambda part: asked.append(part) or tokens(part)
    encoder.encode("a river, a stone. and, stone, river.")
    assert asked == [",", "."]


def test_words_encoded_from_parts_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = packing.Encoder(path), Tokenizer.from_file(path)
    plain = [c for c in map(chr, range(0x2100)) if packing._PLAIN.fullmatch(c)]
    odd = ["", " ", "a ", " a", "a  b", "a \nb", "\na b", "a\n b", "a\n\n\nb  \n\n  c   d", "a b \n\n", "x\u00a0: y", "a_b _ c",
           "x<|endoftext|> y", "don't we'll 'tis l'eau 12ab \u00b2 \u4e00\u4e8c, \u3002"]
    for text in odd + [f"a{c}b {c}1{c}. '{c}{c} {c}" for c in plain]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes(), text


def test_workers_forget_words_once_they_turn_to_another_job(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame([(i, f"word{i} " * 20) for i in range(400)], "doc_id long, text string").repartition(8)
    assert packing.pack_documents(rows, path).count() == 400

    def remembered(batches):
        for _ in batches:
            gc.collect()
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, packing.Encoder) for x in gc.get_objects())]})

    assert {r.n for r in rows.select("doc_id").mapInArrow(remembered, "n long").collect()} == {0}


def test_words_in_use_are_kept_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_WORDS", 10)
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    asked, tokens = Counter(), encoder._tokens
    encoder._tokens = lambda part: asked.update([part]) or tokens(part)
    for i in range(100):
        encoder.encode(f"start river word{chr(97 + i % 26)}{chr(97 + i // 26)}")
    assert asked["\u0120river"] == 1
    assert len(encoder._words) <= 10


def test_rows_of_many_texts_leave_in_small_batches():
    rng = random.Random(8)
    texts = pa.array([_words(rng, 3000, 10**6) for _ in range(900)])
    rows = pa.RecordBatch.from_arrays([pa.array(range(900)), pa.array(range(900)), texts], names=["rank", "text_key", "text"])
    sizes = [b.num_rows for b in repeats._runs(iter([rows]), 50, 16)]
    assert len(sizes) > 1 and max(sizes) < 101_000


def test_patterns_use_every_piece_and_waste_little():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 65, 20_000)
    histogram = dict(zip(*(x.tolist() for x in np.unique(sizes, return_counts=True)), strict=True))
    used, sequences = Counter(), 0
    for pattern, times in packing.packing_patterns(histogram, 64):
        assert sum(s * n for s, n in pattern.items()) <= 64
        used.update({s: n * times for s, n in pattern.items()})
        sequences += times
    assert used == histogram
    assert sequences <= 1.01 * sizes.sum() / 64


def test_urls_get_the_longest_fitting_rule(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("A.net", "/en/x", "block"), ("b.a.net", "/", "block"), ("", "/", "block")]
    pages = [
        "http://a.net/en/1", "http://q.B.a.net/en/xyz", "http://ba.net/en/1", "http://net/", "http://net", None, "no scheme",
        "http://a.net/en/1?u=http://b.org/", "http://a.org/#x", "x://a.net/en/x\n2", "http://a.net/en/1", "http://", "",
    ]
    found = urls.judge_urls(
        spark.createDataFrame([(i, u, "own") for i, u in enumerate(pages)], "page_id long, url string, key string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    ).collect()
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in found}
    assert len(found) == len(pages)
    assert got == {
        0: ("a.net", "a.net/en/", "allow"), 1: ("q.b.a.net", "a.net/en/x", "block"), 2: ("ba.net", "net/", "block"),
        3: ("net", "net/", "block"), 4: ("net", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
        7: ("a.net", "a.net/en/", "allow"), 8: ("a.org", None, "allow"), 9: ("a.net", "a.net/en/x", "block"),
        10: ("a.net", "a.net/en/", "allow"), 11: ("", None, "allow"), 12: ("", None, "allow"),
    }


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 80
    pages = [(1, "http://a/", "short"), (2, "http://b/", "short"), (9, "u\r\nv", long), (4, None, long), (5, "x", None), (None, "x", long), (6, "x", "WARC/1.1\r\n\r\n" * 20)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/out")
    records = warc.read_archives(spark, f"{tmp_path}/out")
    assert records.filter("problem is not null").count() == 0
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(records).collect()}
    assert got == {
        (1, 5, "response", None), (2, 5, "response", None), (9, 160, "revisit", 4), (4, 160, "response", None),
        (5, 0, "response", None), (None, 160, "revisit", 4), (6, 240, "response", None),
    }


def _record(payload: bytes, number: int) -> bytes:
    digest = hashlib.sha256(payload).hexdigest().encode()
    return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nWARC-Payload-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (number, digest, len(payload), payload)


@pytest.mark.parametrize("zipped", [False, True])
def test_damage_costs_only_the_damaged_records(zipped):
    """The archive's bytes are deliberately damaged here."""
    parts = [_record(b"payload %d " % i * 30, i) for i in range(6)]
    parts = [gzip.compress(p) for p in parts] if zipped else parts
    half = len(parts[2]) // 2
    parts[2] = parts[2][:half] + b"\x00\xff" + parts[2][half + 2 :]
    parts[4] = parts[4][: len(parts[4]) // 2]
    data = b"junk" + b"".join(parts)
    rows = list(warc.salvage(data))
    assert [r[4] for r in rows if r[2] is None] == [f"<urn:x:{i}>" for i in (0, 1, 3, 5)]
    gaps = [(r[0], r[1]) for r in rows if r[2]]
    starts = np.cumsum([4, *map(len, parts)]).tolist()
    assert gaps == [(0, 4), (starts[2], len(parts[2])), (starts[4], len(parts[4]))]


def test_shards_are_contiguous_and_even(spark, texts):
    found = shards.balanced_shards(spark.createDataFrame(texts, SCHEMA), 5).collect()
    assert sorted(r.size for r in found) == sorted(len((t or "").encode()) + 16 for _, t, *_ in texts)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in found)
    assert max(sizes.values()) <= sum(sizes.values()) / 5 + largest
    assert shards.balanced_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    """Against every rule tried in turn, on made-up addresses with odd forms."""
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    rng = random.Random(7)
    made = [None, "", "no scheme", "http://", "://NET", "a://b://c.net/x", "http://org?x/fr/", "http://é.org/fr/"]
    for _ in range(300):
        host = ".".join(rng.choices(["www", "a", "notexample", "example"], k=rng.randrange(3)) + [rng.choice(["Example.NET", "example.com", "org", "net", "network"])])
        made.append(f"http://{host}{rng.choice(['/', '', '/en/', '/de/x', '/fr/?q', '/en', '/fr#/', ':80/en/'])}")
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(made)], "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(found) == len(made)
    for i, url in enumerate(made):
        _, scheme, rest = (url or "").partition("://")
        rest = (rest if scheme else "").split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        path = slash + path
        fits = [r for r in rules if (host == r[0] or host.endswith(f".{r[0]}")) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, best and best[0] + best[1]), url
        assert best is None or found[i].verdict == best[2]


def test_fingerprints_follow_content(spark):
    chained = "the cat sat on the mat and the dog saw the bird " * 4
    rows = [(5, chained), (2, chained), (9, None), (7, "the " * 5000), (11, "plain words"), (None, "")]
    found = {r.doc_id: r for r in spotsigs.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert found[5].fingerprint == found[2].fingerprint
    assert found[2].near_next == 1.0
    assert found[9].fingerprint == found[None].fingerprint
    half = len(chained) // 2
    edited = chained[: len(chained) - half] + ("the " * 5000)[:half]
    assert found[5].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[11].near_next == 0.0


def test_likeness_is_true_for_very_unequal_texts(spark):
    rng = random.Random(1)
    long = " ".join(f"the {w}" for w in _words(rng, 900, 5000).split())
    rows = [(1, long), (2, " ".join(long.split()[:24])), (3, long)]
    found = spotsigs.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    for r, after in zip(found, [*found[1:], found[0]], strict=True):
        for value, other in ((r.near_edited, r.edited_fingerprint), (r.near_next, after.fingerprint)):
            a, b = set(r.fingerprint.split()), set(other.split())
            assert value == pytest.approx(len(a & b) / len(a | b))
    assert 0 < found[0].near_next < 0.1


def test_leaks_are_found_and_clean_documents_left(spark):
    rng = random.Random(3)
    items = [(i, _words(rng, rng.randint(12, 40), 5000)) for i in range(60)]
    clean = [(i, _words(rng, 400, 5000)) for i in range(40)]
    leaky = [(100 + i, f"{_words(rng, 150, 5000)} {t.upper()} {_words(rng, 90, 5000)}") for i, t in items]
    half = [(300 + i, f"{_words(rng, 100, 5000)} {' '.join(t.split()[: len(t.split()) // 2])}") for i, t in items]
    rows = spark.createDataFrame([*clean, *leaky, *half, (900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, None), (70, " ")], "item_id long, text string")
    for size in (500_000, 60):  # one index, then several
        found = leaks.with_leaks(rows, benchmark, words_per_index=size).collect()
        assert {(r.doc_id, leak.item_id) for r in found for leak in r.leaks} == {(100 + i, str(i)) for i, _ in items}
    assert leaks.with_leaks(rows, benchmark.limit(0)).filter("size(leaks) > 0").count() == 0


def test_wand_returns_every_item_above_the_threshold():
    rng = random.Random(4)
    index = leaks.ItemIndex(list(range(300)), [_words(rng, 20, 60) for _ in range(300)], [None] * 300)
    for _ in range(30):
        numbers = sorted(rng.sample(range(len(index.words)), 25))
        scores: Counter = Counter()
        for n in numbers:
            row = slice(*index.postings.first[n : n + 2])
            scores.update(dict(zip(index.items[row].tolist(), index.weights[row].tolist(), strict=True)))
        passages = np.zeros(len(numbers), dtype=np.int64)
        for limit in (0.05, 0.5):
            found = {i for _, i, _ in index.search(passages, np.array(numbers), limit)}
            assert found == {i for i, s in scores.items() if s >= limit}


def test_toxic_words_and_their_inflections_are_found(spark):
    """The insults are invented words."""
    rng = random.Random(6)
    ends = ["a", "en", "ot", "is", "um", "er"]
    bad = lambda some: " ".join(f"zagrub{rng.choice(some)}" for _ in range(3))
    rows = [(i, f"{_words(rng, 40)} {bad(ends[:4]) if i % 2 else ''} {_words(rng, 40)}", i % 2) for i in range(400)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    new = [(1, f"{_words(rng, 300)} {bad(ends[4:])}", 1), (2, _words(rng, 300), 0), (3, None, 0), (4, "", 0)]
    scored = toxicity.score_documents(spark.createDataFrame(new, "doc_id long, text string, toxic int"), model)
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in scored.collect())


def test_toxicity_spread_over_many_words_is_found(spark):
    """Both classes use the same invented words, toxic texts some of them more often."""
    rng = random.Random(8)
    text = lambda toxic, n: " ".join(f"{'zam' if rng.random() < (0.7 if toxic else 0.3) else 'lor'}{rng.choice('aeiou')}" for _ in range(n))
    rows = [(i, text(i % 2, 200), i % 2) for i in range(400)]
    model = toxicity.train(
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
        spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"),
    )
    new = [(text(i % 2, n), i % 2) for i, n in enumerate([200, 200, 2000, 2000, 20_000, 20_000])]
    scored = toxicity.score_documents(spark.createDataFrame(new, "text string, toxic int"), model).collect()
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in scored)


def test_new_words_are_weighed_together_and_by_their_letters():
    """The words are invented."""
    grams = {g: (0, 90) if w == "zamor" else (90, 0) for w in ("zamor", "lorum", "üz") for g in toxicity.letter_grams(w)}
    models = toxicity.LetterModels(grams)
    calls, weigh = [], models._word_ratios
    models._word_ratios = lambda words: calls.append(words) or weigh(words)
    texts = ["zamor", "lorum", "üz", "zamor lorum üz", "", None, "lorum"]
    found = models.evidence(pa.array(texts))[:, 0]
    assert len(calls) == 1 and sorted(calls[0]) == ["lorum", "zamor", "üz"]
    assert found[0] > 0 > found[1] == found[6] and found[3] == pytest.approx(found[:3].mean()) and not found[4:6].any()
    inflected = models.evidence(pa.array(["zamoris", "loruma"]))[:, 0]
    assert inflected[0] > 0 > inflected[1]


def test_most_toxic_run_is_the_best_of_all_runs():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 60):
        x = rng.normal(0, 2, n)
        runs = [(x[i:j].sum() - math.log(n)) / (j - i + 1) for i in range(n) for j in range(i + 1, n + 1)]
        assert toxicity.most_toxic_run(x) == pytest.approx(max(runs))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_sums_to_one_and_matches_counts(spark, order):
    train = ["a b a c", "a b", "B a a", "c", None, "d a b"] * 3
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(train)], "doc_id long, text string")
    model = language_model.train(documents, order=order)
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    texts = ["a", "a a", "a b", "a c", "a d", "a zzz", "new b", ""]
    scored = language_model.score_documents(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    found = {r.text: r for r in scored.collect()}
    for text, r in found.items():
        base = sum(math.log10((counts[w] + 1) / (model.tokens + len(counts) + 1)) for w in [*text.split(), None])
        assert r.base_score == pytest.approx(base)
    # After "a", the chances of each known token and of an unseen word make up 1.
    tokens = np.array([*(next(iter(word_hashes(pa.array([w]))))[0] for w in "abcd"), language_model.END])
    words = language_model._Sorted(model.folder, "words", "word_counts", model.words)
    ranks = [int(words.find(tokens[i : i + 1])[0][0]) for i in range(len(tokens))]
    chances = language_model._chances(model)
    after = lambda *r: chances(np.array(r), np.array([len(r)]))[-1]
    assert sum(after(ranks[0], r) for r in [*ranks, -1]) == pytest.approx(1)
    assert sum(after(ranks[3], ranks[0], ranks[1], r) for r in [*ranks, -1]) == pytest.approx(1)


def _plain_model(texts: list[str], order: int):
    """Interpolated modified Kneser-Ney with dictionaries: log10 probability of a text."""
    padded = lambda t: [*["<s>"] * (order - 1), *t.lower().split(), "</s>"]
    counts = {order: Counter(tuple(p[i : i + order]) for p in map(padded, texts) for i in range(len(p) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    off = {}
    for n, own in counts.items():
        few = Counter(own.values())
        by = language_model.discounts(*(few[i] for i in range(1, 5)))
        off[n] = lambda c, by=by: by[min(c, 3) - 1] if c else 0
    after: dict = defaultdict(list)
    for own in counts.values():
        for gram, c in own.items():
            after[gram[:-1], len(gram)].append(c)

    def chance(context: tuple, word: str) -> float:
        n = len(context) + 1
        back = chance(context[1:], word) if context else 1 / (len(counts[1]) + 1)
        held = after.get((context, n))
        if not held:
            return back
        c = counts[n][*context, word]
        return (c - off[n](c) + sum(map(off[n], held)) * back) / sum(held)

    def score(text: str) -> float:
        p = padded(text)
        return sum(math.log10(chance(tuple(p[i - order + 1 : i]), p[i])) for i in range(order - 1, len(p)))

    return score


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_equals_a_plain_one(spark, order):
    rng = random.Random(11)
    train = [" ".join(rng.choices("abcdefghij", range(10, 0, -1), k=rng.randrange(12))) for _ in range(400)]
    model = language_model.train(spark.createDataFrame([(t,) for t in train], "text string"), order=order)
    texts = [*train[:40], "a zzz b", "j j j i", "new", ""]
    plain = _plain_model(train, order)
    scored = language_model.score_documents(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    for r in scored.collect():
        assert r.score == pytest.approx(plain(r.text)), r.text


def test_language_model_ships_counts_before_its_input_ends():
    read = []

    def batches():
        for i in range(12):
            read.append(i)
            text = " ".join(map(str, range(i * 100_000, (i + 1) * 100_000)))
            yield pa.RecordBatch.from_arrays([pa.array([text])], names=["text"])

    rows = language_model._pack_words(batches(), language_model._spread(1 << 64, 1))
    first = next(rows)
    assert len(read) < 12
    counts = [language_model._unpack(pa.Table.from_batches([r])) for r in (first, *rows)]
    keys, counts = language_model._merge(*map(list, zip(*counts, strict=True)))
    assert len(keys) == 1_200_001 and counts.sum() == 1_200_012


def test_stored_counts_and_keys_come_back_whole(tmp_path):
    rng = np.random.default_rng(1)
    counts = rng.choice([0, 1, 2, 254, 255, 256, 10**12], 1000)
    language_model._SmallCounts.save(str(tmp_path), "c", counts)
    assert (language_model._SmallCounts(str(tmp_path), "c").all() == counts).all()
    keys = np.unique(np.append(rng.integers(0, 2**36, 1000, dtype=np.uint64), np.array([0, 2**32, 2**50], dtype=np.uint64)))
    language_model._HalfKeys.save(str(tmp_path), "k", keys)
    held = language_model._HalfKeys(str(tmp_path), "k")
    assert (held.all() == keys).all()
    asked = np.unique(np.concatenate([keys, keys + np.uint64(1), rng.integers(0, 2**51, 500, dtype=np.uint64)]))
    assert (held.searchsorted(asked) == np.searchsorted(keys, asked)).all()
    language_model._HalfKeys.save(str(tmp_path), "none", keys[:0])
    assert len(language_model._HalfKeys(str(tmp_path), "none").all()) == 0


def test_words_further_back_change_a_score(spark):
    documents = spark.createDataFrame([("p x q",), ("r x s",)] * 20, "text string")
    model = language_model.train(documents)
    scored = language_model.score_documents(spark.createDataFrame([("p x q",), ("p x s",)], "text string"), model)
    found = {r.text: r.score for r in scored.collect()}
    assert found["p x q"] > found["p x s"] + 0.5


def test_empty_corpus_gives_an_even_model(spark):
    empty = spark.createDataFrame([], "text string")
    model = language_model.train(empty)
    assert language_model.score_documents(spark.createDataFrame([("a b",)], "text string"), model).first().score == 0
