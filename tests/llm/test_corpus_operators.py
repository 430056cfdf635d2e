"""Every corpus operator against a plain version on small made-up rows."""

import collections
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthwise.llm import (bit_mixing, byte_bpe, co_training, language_evidence, near_duplicates, packing, paragraph_sketches,
                           personal_data, quality_rules, repeated_text, tokens)

SCHEMA = "doc_id bigint, text string, spans string, kept string, id string"
JSON_FILE, RANK_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"))
WORDS = [a + b + c for a in ("ka", "to", "mi", "ré", "su", "北") for b in ("lo", "ne", "wi", "ßa", "do") for c in ("", "n", "rt", "l")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def documents(spark, held):
    """Rows with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in held], SCHEMA)


@pytest.fixture(scope="module")
def held():
    """Ordinary, odd, copied and nearly copied texts."""
    a, b, c = prose(1, 400), prose(2, 120), prose(3, 90)
    near = a.split(" ")
    near[200] = "changed"
    return [(1, a), (2, a), (3, " ".join(near)), (4, b), (5, prose(4, 50) + " " + c), (6, c + " " + prose(5, 60)), (7, None), (8, ""), (9, "  \n"),
            (10, "one two"), (11, "One TWO"), (12, "� 😀 á \x00 <|endoftext|>"), (13, "x" * 5_000), (14, prose(6, 9_000)), (15, b[:300])]


def test_repeated_strings_are_removed(spark, held):
    rows = [(i, (t or "").encode()) for i, t in held]
    seen = collections.Counter(t[k:k + 200] for _, t in rows for k in range(len(t) - 199))
    expected = {}
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[i] = (len(t), int(gone.sum()), runs, bytes(np.frombuffer(t, np.uint8)[~gone]))
    found = repeated_text.without_repeats(documents(spark, held))
    assert set(found.columns) == {"doc_id", "text", "spans", "id", "kept", "n_bytes", "n_removed", "n_spans"}
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == expected
    assert expected[5][1] and not expected[14][1]
    whole = repeated_text.without_repeats(documents(spark, held), whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None and len(r.kept) <= len(expected[r.doc_id][3]) for r in whole)


def test_copied_passages_are_sorted_once(spark, monkeypatch):
    """Forty copies of a passage give hardly more suffixes to sort than two."""
    sort, counts = repeated_text._sorted_runs, []

    def counted(docs, picked, *rest):
        counts.append(picked.selectExpr("sum(size(places))").first()[0])
        return sort(docs, picked, *rest)
    monkeypatch.setattr(repeated_text, "_sorted_runs", counted)
    passage = prose(1, 600)
    size = len(passage.encode())
    for n in (2, 40):
        rows = [(k, f"{prose(10 + k, 60)} {passage} {prose(100 + k, 60)}") for k in range(n)]
        found = repeated_text.without_repeats(documents(spark, rows)).agg(F.min("n_removed"), F.max("n_removed")).first()
        assert size <= found[0] <= found[1] <= size + 20
    # the anchors near both ends of the passage have other bytes around them in each text
    assert counts[-1] < 10 * counts[0]


def test_merge_of_runs_never_loses_order():
    rng = np.random.default_rng(3)
    rows = [np.sort(repeated_text.as_strings(rng.integers(97, 99, (n, 12)).astype(np.uint8))) for n in (7, 1, 0, 30, 12)]
    runs = []
    for own in rows:
        keys = np.frombuffer(own.tobytes(), np.uint8).reshape(-1, 12)
        common, rest = repeated_text.front_coded(keys) if len(keys) else (np.zeros(0, np.uint16), keys)
        runs.append(repeated_text.Run(common.tobytes(), rest.tobytes(), 12))
    merged = list(repeated_text.merge(runs))
    assert [m[2] for m in merged] == sorted(x for own in rows for x in own.tolist())
    for (_, _, a, _), (_, _, b, shared) in zip(merged, merged[1:]):
        assert shared == len(os.path.commonprefix([a, b]))


def brute_groups(held, size, percent):
    sets = {}
    for i, t in held:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates_lose_no_link(spark, held, size, percent):
    rng, more = random.Random(5), []
    for k in range(120):  # chains of short and medium texts that differ in a word or two
        words = prose(100 + k // 12, rng.choice([6, 9, 14, 45])).split(" ")
        for _ in range(rng.choice([0, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        more.append((100 + k, " ".join(words)))
    rows = [*held, *more]
    found = near_duplicates.near_duplicates(documents(spark, rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, size, percent)


def test_every_token_is_packed_once(spark, held):
    known = Tokenizer.from_file(JSON_FILE)
    known.encode_special_tokens = True
    expected = {i: [*known.encode(t or "", add_special_tokens=False).ids, 0] for i, t in held}
    found, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack(documents(spark, held), JSON_FILE, window=128).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in found.items()} == expected
    sizes = []
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist()
        sizes.append(ends[-1])
    assert max(sizes) <= 128 and sum(s < 128 for s in sizes) <= 2


def test_a_window_is_filled_with_the_nearest_text():
    rng = np.random.default_rng(1)
    topics = [rng.integers(100 * k, 100 * k + 40, 60) for k in range(30) for _ in range(2)]
    order = rng.permutation(60)
    ids, length = np.concatenate([topics[k] for k in order]), np.full(60, 60)
    parts, _ = packing.fill(ids, length, np.ones(3_000), 120, 0)
    beside = collections.defaultdict(set)
    for piece, _, _, sequence, _ in parts:
        beside[sequence].add(order[piece] // 2)
    assert all(len(topics) == 1 for topics in beside.values())


def test_large_groups_of_near_copies_find_each_other():
    rng = np.random.default_rng(4)
    groups = rng.permutation(np.repeat([0, 1], 50))
    pieces = [np.concatenate([np.arange(100 * k, 100 * k + 55), rng.integers(300, 900, 5)]) for k in groups]
    ids, length, idf = np.concatenate(pieces), np.full(100, 60), rng.uniform(0.1, 5, 1_000)
    held = [collections.Counter(p.tolist()) for p in pieces]
    like = lambda a, b: sum(idf[t] * held[b][t] * (packing.K1 + 1) / (held[b][t] + packing.K1) for t in held[a] if held[b][t])
    index = packing.Index(ids, length, idf)
    for a in (0, 50):
        assert np.delete(index.scores(a), a) == pytest.approx([like(a, b) for b in range(100) if b != a], rel=1e-5)
    beside = collections.defaultdict(set)
    for piece, _, _, sequence, _ in packing.fill(ids, length, idf, 120, 0)[0]:
        beside[sequence].add(groups[piece])
    assert all(len(own) == 1 for own in beside.values())


def test_fingerprints_tell_versions_apart(spark, held):
    rows = sorted((i, t or "") for i, t in held)[::-1]
    found = {r.doc_id: r for r in paragraph_sketches.compare_with_next(documents(spark, held)).collect()}
    for (i, t), (_, u) in zip(rows, [*rows[1:], rows[0]]):
        assert found[i].edited == t[:len(t) - len(t) // 2] + u[:len(t) // 2] and found[i].n_chars == len(t)
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint
    assert found[2].near_next == 1 and 0.5 < found[3].near_next < 1 and found[14].near_next < 0.1
    for version in (found[1], found[14]):
        keys, _ = paragraph_sketches.digests(np.frombuffer(dict(rows)[version.doc_id].encode(), np.uint8), np.array([0, len(dict(rows)[version.doc_id].encode())]))
        assert set(paragraph_sketches.paragraphs(version.fingerprint)) == set(keys)


def test_personal_data_by_rule_and_by_example(spark):
    # made-up addresses and numbers
    rng = random.Random(2)
    held = [(k, f"{prose(k, 12)} {rng.choice(['+1 (555) 010-4477', 'jo.' + str(k) + '@mail.example.com', '4539578763621486', '10.1.2.' + str(k % 250)])} {prose(k + 900, 9)}") for k in range(300)]
    held += [(900, "ré a@b.c_d@e.f, 1.2.3.4.5.6.7.8 +12 34 (56) 78-90 and 256.1.1.1"), (901, None), (902, ""), (903, "9" * 3_000), (904, "call 4539 5787 6362 1487 now")]
    found = {r.doc_id: r for r in personal_data.find(documents(spark, held)).collect()}
    rule = lambda i: [(s.kind, dict(held)[i][s.begin:s.end]) for s in found[i].spans if s.by_rule]
    assert rule(900) == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+12 34 (56) 78-90")]
    assert all(len(rule(k)) == 1 for k in range(300))
    assert found[901].spans == found[902].spans == [] and rule(903) == []
    clean = {r.doc_id: r.text for r in personal_data.redact(personal_data.find(documents(spark, held))).collect()}
    assert clean[901] is None and not re.search(r"@mail|4539578763621486|010-4477", "".join(clean[k] for k in range(300)))


def test_copies_do_not_crowd_out_personal_data(spark):
    # made-up addresses among many copies of a few lines without any
    held = [(k, f"page {k % 3} of the same old text") for k in range(3_000)] + [(5_000 + k, f"write to jo.{k}@mail.example.com today") for k in range(30)]
    x, y = personal_data.draw_windows(documents(spark, held), 40)
    assert len(np.unique(x, axis=0)) == len(x) == 33 and (y > 0).any(axis=1).sum() == 30
    assert personal_data.learn(documents(spark, held), 20) is not None


def test_languages_from_text_markup_and_host(spark):
    # made-up words stand for two languages
    speak = lambda lang, seed, n: " ".join(random.Random(seed).choices({"aa": ["tola", "mire", "kano"], "bb": ["schu", "grob", "wüst"]}[lang], k=n))
    labelled = spark.createDataFrame([(lang, speak(lang, k, 20)) for lang in ("aa", "bb") for k in range(20)] + [(None, "tola"), ("aa", None)], "language string, text string")
    rows = [(k, speak(lang, k, 15), lang, "one" if lang == "aa" else "two", None, f"{lang}.example.{'one' if lang == 'aa' else 'two'}") for lang in ("aa", "bb") for k in range(20)]
    rows += [(100, "", None, None, None, "bb.example.two"), (101, None, "aa", "one", None, None), (102, "wüst grob schu wüst", "aa", None, None, None), (103, None, None, None, None, None)]
    schema = "doc_id int, text string, declared string, suffix string, domain string, host string"
    found = language_evidence.identify(spark.createDataFrame(rows, schema), labelled).collect()
    assert len(found) == len(rows) and all(r.language == r.declared for r in found if r.doc_id < 100)
    by_id = {r.doc_id: r for r in found if r.doc_id >= 100}
    assert (by_id[100].language, by_id[101].language, by_id[102].language) == ("bb", "aa", "bb") and by_id[103].probability < 0.6
    page = spark.createDataFrame([("https://www.a-b.example.org:80/x", "<HTML class=x lang='De-at'><script>var no=1</script><p>ja<!-- no --></p>"), (None, None)], "url string, html string")
    seen = language_evidence.page_evidence(page).collect()
    assert (seen[0].declared, seen[0].host, seen[0].domain, seen[0].suffix, seen[0].text.split()) == ("de", "www.a-b.example.org", "example.org", "org", ["ja"])
    assert seen[1].host is seen[1].declared is None


def test_rare_languages_are_kept(spark):
    # made-up words stand for languages, 60 of which have one text each
    speak = lambda lang, seed: " ".join(random.Random(seed).choices([f"{lang}{x}{lang[::-1]}" for x in "aeiou"], k=40))
    rare = [f"{a}{b}" for a in "bcdfgh" for b in "klmnprstvw"]
    held = [("en", speak("yo", k)) for k in range(1_500)] + [(lang, speak(lang, 1)) for lang in rare] + [("n/a?", speak("zz", 1)), ("xx", "")]
    rows = [(lang, speak(lang, 2)) for lang in rare] + [("en", speak("yo", 9_999))]
    asked = spark.createDataFrame([(*r, None, None, None, None) for r in rows], "own string, text string, declared string, suffix string, domain string, host string")
    found = language_evidence.identify(asked, spark.createDataFrame(held, "language string, text string")).collect()
    assert len(found) == 61 and all(r.language == r.text_language == r.own for r in found)
    assert language_evidence.learn(spark.createDataFrame(held, "language string, text string"))[0] == sorted(["en", *rare])


def test_language_model_prefers_what_it_has_learned(spark, held):
    rows = [*held, *((100 + k, prose(k, 150)) for k in range(60)), (500, "".join(random.Random(1).choices("qxzjv#%", k=900)))]
    found = {r.doc_id: r for r in bit_mixing.score(documents(spark, rows), held_out="id % 5 = 0").collect()}
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in rows}
    count = collections.Counter(x for i, words in split.items() if i % 5 for x in words)
    size = sum(count.values()) + len(count) + 1
    for i, words in split.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(words), sum(count[x] > 0 for x in words), sum(count.values()))
        assert r.base_score == pytest.approx(sum(np.log10((count[x] + 1) / size) for x in words))
        assert r.score <= 0
    assert found[500].bits_per_byte > 2 * found[105].bits_per_byte and found[105].bits_per_byte < 4


def test_co_training_learns_both_views(spark):
    rows = [(k, prose(k, 60) + (" vile scum" if k % 4 == 0 else ""), f"s{k % 3}", len(str(k))) for k in range(800)]
    docs = spark.createDataFrame([*rows, (5_000, None, None, None), (None, "", "s1", 1)], "doc_id bigint, text string, source string, n_chars int")
    labels = spark.createDataFrame([(k, k % 4 == 0, k % 3 == 1) for k in range(0, 800, 2)] + [(0, True, False), (None, True, True)], "doc_id bigint, bad boolean, local boolean")
    found = {r.doc_id: r for r in co_training.score(docs, labels, ["bad", "local"], ["source", "n_chars"]).collect()}
    assert len(found) == 802
    unseen = [k for k in range(1, 800, 2)]
    assert np.mean([(found[k].bad > 0.5) == (k % 4 == 0) for k in unseen]) > 0.97
    assert np.mean([(found[k].local > 0.5) == (k % 3 == 1) for k in unseen]) > 0.97
    nothing = co_training.score(docs, labels.limit(0), ["bad"], ["source"])
    assert nothing.where("bad IS NOT NULL").count() == 0 and nothing.count() == 802


def test_views_teach_each_other_from_all_documents(spark):
    # "grume" is in no labelled text, and 20 of 4,000 others tell by their source that it is bad
    held = [(k, prose(k, 30) + (" vile scum" if k % 4 == 0 else ""), "dark" if k % 4 == 0 else "fair") for k in range(400)]
    held += [(1_000 + k, prose(1_000 + k, 30) + (" grume" if k % 200 == 0 else ""), "dark" if k % 200 == 0 else "fair") for k in range(4_000)]
    held += [(9_000 + k, prose(9_000 + k % 20, 30) + (" grume" if k < 20 else ""), "new") for k in range(40)]
    docs = spark.createDataFrame(held, "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([(k, k % 4 == 0) for k in range(400)], "doc_id bigint, bad boolean")
    found = {r.doc_id: r.bad for r in co_training.score(docs, labels, ["bad"], ["source"], fit_rows=400).collect()}
    assert len(found) == len(held)
    odds = lambda k: np.log(found[k] / (1 - found[k]))
    assert np.mean([odds(9_000 + k) - odds(9_020 + k) for k in range(20)]) > 1


def test_quality_counts_and_verdicts(spark, held):
    junk = [(100 + k, " ".join(w + "###$$$" for w in prose(k, 80).split())) for k in range(5)]
    fine = [(200 + k, prose(k, 100)) for k in range(200)]
    rows = [*held, *junk, *fine, (999, "a b c d e a b c d e f\n\na b\na b\n")]
    labels = spark.createDataFrame([*((i, True) for i, _ in fine), *((i, False) for i, _ in junk)], "id bigint, good boolean")
    found = {r.doc_id: r for r in quality_rules.judge(documents(spark, rows), labels).collect()}
    for i, t in rows:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
    assert not any(found[i].kept for i, _ in junk) and sum(found[i].kept for i, _ in fine) >= 199


def test_every_code_point_has_the_class_that_the_library_gives_it():
    kinds = byte_bpe.code_point_classes()
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for kind, pattern in ((byte_bpe.LETTER, r"\p{L}"), (byte_bpe.NUMBER, r"\p{N}"), (byte_bpe.SPACE, r"\s")):
        one = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        ids = one.encode_ordinary("".join(map(chr, points)))
        assert bytes(ids).decode() == "".join(chr(c) for c in points if kinds[c] == kind)


def test_cells_never_rule_out_a_link():
    rng = np.random.default_rng(5)
    for n in (1, 3, 64, 129, 700, 9_000):
        for gone in (0, 0.05, 0.1, 0.2, 0.4, 1):
            pool = rng.integers(0, 1 << 63, 2 * n, np.uint64)
            a, b = pool[:n], np.concatenate([pool[int(gone * n):n], pool[n:n + int(gone * n) // 3]])
            shared, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            cells = [near_duplicates.cell_counts(np.sort(x), np.array([0, len(x)])) for x in (a, b)]
            possible = near_duplicates.may_link(*cells, 80)[0]
            assert possible or 100 * shared < 80 * union
            assert not possible or n < 64 or 100 * shared > 60 * union


def test_byte_pairs_as_the_library_and_back(spark, held):
    import base64
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(RANK_FILE, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = [*held, (50, "it's  we'll\t\n x'LL ١٢٣ a b  \r\n"), (51, " "), (52, "'")]
    for r in tokens.decode(tokens.encode(documents(spark, rows), RANK_FILE), RANK_FILE).collect():
        text = dict(rows)[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


@pytest.mark.parametrize("job", [
    lambda d: repeated_text.without_repeats(d), lambda d: near_duplicates.near_duplicates(d), lambda d: packing.pack(d, JSON_FILE),
    lambda d: paragraph_sketches.compare_with_next(d), lambda d: personal_data.find(d), lambda d: bit_mixing.score(d),
    lambda d: quality_rules.judge(d, d.select("id", F.lit(True).alias("good"))), lambda d: tokens.encode(d, RANK_FILE)])
def test_empty_tables_and_rows_without_anything(spark, job):
    docs = spark.createDataFrame([], SCHEMA)
    assert job(docs).collect() == []
    bare = spark.createDataFrame([(None, None, None, None, None), (None, None, None, None, None), (1, None, None, None, None)], SCHEMA)
    assert len(job(bare).collect()) == 3
