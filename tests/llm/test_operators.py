"""Training-data operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from recoflow.llm import (decontamination, exact_dedup, language_model, line_dedup, near_dedup, packing, passages,
                          sharding, toxicity, warc)
from recoflow.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, text_hash string, slot int"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, near copies, shared lines, and odd rows."""
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        lines = [" ".join(words(rng, rng.randint(4, 30))) for _ in range(rng.randint(1, 8))]
        rows.append((i, "\n".join(lines)))
    for i in range(60, 90):
        changed = rows[i % 7][1].split(" ")
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(len(changed))] = "CHANGED"
        rows.append((i, " ".join(changed)))
    rows += [(90, rows[3][1]), (91, rows[3][1].replace(" ", "  \t")), (92, ""), (93, None), (None, rows[5][1]), (None, None),
             (94, "one"), (95, "One"), (96, " ".join(words(rng, 9_000))), (96, "another text of the same id"), (3, rows[3][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s" if (i or 0) % 3 else None, 1, "x", "y", 2) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, n: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[k:k + n]) for k in range(max(1, len(found) - n + 1))) if found else frozenset()


def test_exact_duplicates_keep_the_smallest_id(spark, docs, texts, nothing):
    digests = exact_dedup.digest_documents(docs)
    index = exact_dedup.DigestIndex(spark, "digests_for_test", work_dir(spark, "digests"))
    rows = exact_dedup.exact_duplicates(digests, index).collect()
    groups: dict[str, list] = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    expected = sorted((-1 if i is None else i, min((x for x in g if x is not None), default=None), len(g))
                      for g in groups.values() for i in g)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups) == index.read().count()
    index.add(digests)
    assert index.read().count() == len(groups)
    empty = exact_dedup.DigestIndex(spark, "digests_of_nothing", work_dir(spark, "digests"))
    assert exact_dedup.exact_duplicates(exact_dedup.digest_documents(nothing), empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets = {(i, t): shingles(t, 4) for i, t in texts}
    group = {k: k for k in sets}
    order = {k: (k[0] is None, k[0] or 0) for k in sets}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    keys = list(sets)
    for n, a in enumerate(keys):
        for b in keys[:n]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)), key=order.get)
                group[y] = x
    expected = sorted(repr((i, len(sets[i, t]), root((i, t))[0])) for i, t in texts)
    rows = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert sorted(repr((r.doc_id, r.n_shingles, r.component_id)) for r in rows) == expected
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_visitors_are_linked_to_all_similar_hosts():
    rng = random.Random(3)
    base = range(40)
    rows = [(i % 9, sorted({*rng.sample(base, rng.randint(30, 40)), *rng.sample(range(40, 90), rng.randint(0, 6))}), i % 3 == 0)
            for i in range(60)]
    expected = {(c, d) for c, a, visits in rows if visits for d, b, other in rows
                if not other and c != d and len({*a} & {*b}) * 100 >= len({*a} | {*b}) * 80}
    table = pa.table({"component": [r[0] for r in rows], "visits": [r[2] for r in rows],
                      "shingles": pa.array([r[1] for r in rows], pa.list_(pa.int64()))})
    links = near_dedup.similar_components(table, 80).to_pylist()
    assert sorted(expected) == sorted((link["u"], link["v"]) for link in links) and 0 < len(expected) < 24


def test_leaks_match_exact_containment(spark, docs, texts, nothing):
    items = [(1, " ".join(texts[2][1].split()[:20])), (2, texts[96][1] and "no such words in any text at all"), (3, None),
             (4, ""), (5, "one"), (5, " ".join(texts[98][1].split()[4000:4040]))]
    found = decontamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = [(i, item) for i, t in texts for item, q in items
                if (s := shingles(q, 5)) and 100 * len(s & shingles(t, 5)) >= 80 * len(s)]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.item_id)) for r in found) and expected
    assert decontamination.leaked_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_repeated_runs_of_lines_are_deleted(docs, texts, nothing):
    seen, expected = set(), {}
    for i, t in sorted({x for x in texts if x[1] is not None}, key=lambda x: (x[0] is None, x[0] or 0)):
        lines = [(n, line) for n, line in enumerate(t.split("\n")) if line]
        dropped = set()
        for (n, a), (m, b) in zip(lines, lines[1:]):
            dropped |= {n, m} if (a, b) in seen else set()
            seen.add((a, b))
        expected[i, t] = "\n".join(line for n, line in enumerate(t.split("\n")) if n not in dropped), len(dropped)
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "lines_dropped"]
    rows = out.collect()
    assert Counter((r.doc_id, r.text, r.lines_dropped) for r in rows) == Counter(
        (i, *expected.get((i, t), (t, 0))) for i, t in texts)
    assert {r.text_hash for r in rows} == {"y"} and any(r.lines_dropped for r in rows)
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_a_repeated_paragraph_between_different_lines_is_deleted(spark):
    rng = random.Random(6)
    paragraph, short, unspaced = " ".join(words(rng, 50)), " ".join(words(rng, 49)), "文字" * 100
    rows = [(i, "\n".join([f"above {i}", paragraph, f"between {i}", short, f"below {i}", unspaced])) for i in range(3)]
    rows += [(3, paragraph), (4, f"{paragraph}\n\nown\n{paragraph}"), (5, short)]
    left = {r.doc_id: (r.text, r.lines_dropped)
            for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {0: (rows[0][1], 0), 3: ("", 1), 4: ("\nown", 2), 5: (short, 0),
                    **{i: (f"above {i}\nbetween {i}\n{short}\nbelow {i}", 2) for i in (1, 2)}}


def test_documents_of_very_many_lines(spark):
    text = "\n".join(f"line {i}" for i in range(200_000))
    rows = spark.createDataFrame([(1, text), (2, text + "\nnew\n")], "doc_id long, text string")
    left = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert left == {1: (text, 0), 2: ("new\n", 200_000)}


def test_packing_is_an_exact_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    options = {"finish": packing.piece_checksums, "schema": "doc_id long, start long, length long, ids_crc32 long, "
                                                            "doc_tokens long, sequence_id long, offset long"}
    pieces = packing.pack_documents(docs, path).collect()
    got = Counter((p.doc_id, p.doc_tokens, p.start + k, token) for p in pieces for k, token in enumerate(p.ids))
    ids = [(i, whole.encode(t or "", add_special_tokens=False).ids + [packing.END_ID]) for i, t in texts]
    assert got == Counter((i, len(tokens), k, token) for i, tokens in ids for k, token in enumerate(tokens))
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids)))
    for number, parts in sequences.items():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
        assert sum(n for _, n in parts) == packing.SEQUENCE_LENGTH or number == max(sequences)
    sums = packing.pack_documents(docs, path, **options).collect()
    assert {(p.doc_id, p.start, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p.ids))) for p in pieces} == {
        (p.doc_id, p.start, p.ids_crc32) for p in sums}
    assert packing.pack_documents(nothing, path).count() == 0


def test_words_are_tokenized_once_whatever_marks_follow_them():
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, by_word = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    by_word.encode(pa.array(["One, one. One! two, two. two! three, three. three!"]), packing.END_ID)
    assert len(by_word.known) == 6
    rng = random.Random(14)
    parts = ["don't", "'S", "a.b", "x1", "É", "é", "e\u0301", "=\u0338", "\u0130", "ΣΑΣ", "天", "\xa0", " ", "\n", "...", "'", "_", "&", "<", "<|"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(500)] + ["", "end<|endoftext|>.", "end<|ENDOFTEXT|>."]
    for text in texts:
        ids, _ = by_word.encode(pa.array([text]), packing.END_ID)
        assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_every_window_has_its_mixture():
    turns = packing.mixture_turns({"a": 50_000, "b": 30_000, "c": 20_000}, None, 1000)
    taken = {}
    for queue, total in enumerate(turns.totals):
        for n, sequence, _ in turns.pieces(queue, 0, total, 1000):
            taken[sequence, queue] = taken.get((sequence, queue), 0) + n
    assert all(abs(taken[s, q] - share) <= 3 for s in range(100) for q, share in enumerate((500, 300, 200)))


def test_weights_hold_for_small_sources(spark, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    tokens = spark.createDataFrame([(1, "big", 0, 0, [7] * 10_000), (2, "middle", 0, 0, [8] * 5_000), (3, "small", 0, 0, [9] * 1_000)],
                                   "doc_id long, queue string, part int, before long, ids array<int>")
    pieces = packing.pack(tokens, length=1000, window_sequences=1, weights={"small": 0.5, "big": 0.5}).collect()
    taken = Counter()
    for p in pieces:
        taken[p.sequence_id, p.doc_id] += len(p.ids)
    assert abs(taken[0, 3] - taken[0, 1]) <= 3 and taken[0, 3] > 350
    assert sum(taken.values()) == 16_000


def test_responses_without_a_length_are_whole():
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:Q336IN72UWT7ZYK5DXOLT2XK5I3XMZ5Y\r\n"
              b"Content-Length: 46\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\na\r\n\r\n")
    [found] = warc.parse_records(record)
    assert (found["payload"], found["payload_bytes"], found["intact"]) == (b"a", 1, True)


def test_archives_round_trip(spark):
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    pages = [(1, "http://a", html), (2, "http://b\n", html), (3, None, None), (4, "http://c", ""), (5, "http://d", "x"), (None, "u", html)]
    path = work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(captures) == len(pages) and all(c.request and c.metadata for c in captures)
    kinds = {c.metadata.fields.get("page-id"): (c.response.type, c.metadata.fields.get("refers-to-page-id")) for c in captures}
    assert kinds == {"1": ("revisit", "2"), "2": ("response", None), "3": ("revisit", "4"), "4": ("response", None),
                     "5": ("response", None), None: ("revisit", "2")}
    stored = {bytes(c.response.payload).decode() for c in captures if c.response.payload is not None}
    assert stored == {html, "", "x"} and all(c.response.intact is not False for c in captures)


def test_shards_are_even_and_move_little(docs):
    names = sharding.shard_names(10)
    full, fewer = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    sizes = [full.count(name) for name in names]
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(full, fewer)) < 0.3 * len(full)
    placed = sharding.place(docs, names, "doc_id", "text")
    assert placed.count() == docs.count() and all(r.shard in names for r in placed.collect())
    path = work_dir(docs.sparkSession, "shards")
    sharding.write_shards(placed, path, files_per_shard=2)
    written = docs.sparkSession.read.parquet(path).select(*placed.columns)
    assert Counter(map(repr, written.collect())) == Counter(map(repr, placed.collect()))
    with pytest.raises(ValueError):
        sharding.lookup_table(names[:3], 12)


def test_passages_with_changes_are_found(spark, nothing):
    rng = random.Random(9)
    shared = words(rng, 90)
    rows = []
    for i in range(40):
        own = words(rng, 200)
        if i % 4 == 0:
            copy = list(shared)
            copy[rng.randrange(30, 60)] = "changed"
            own[50:50] = copy
        rows.append((i, " ".join(own)))
    rows += [(40, None), (41, ""), (None, rows[0][1])]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = {r.doc_id for r in found} | {s for r in found for s in r.source_ids}
    assert named - {None} == set(range(0, 40, 4))
    assert all(85 <= r.words for r in found)
    assert passages.repeated_passages(nothing).count() == 0


def test_short_passages_with_many_changes_are_found(spark):
    rng = random.Random(12)
    rows = []
    for i in range(0, 600, 2):
        passage = words(rng, rng.randint(50, 80))
        changed = list(passage)
        for k in rng.sample(range(2, len(passage) - 2), round(len(passage) * rng.uniform(0.05, 0.15))):
            changed[k] = "changed"
        rows += [(i + n, " ".join(words(rng, 100) + p + words(rng, 100))) for n, p in enumerate((passage, changed))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {frozenset((r.doc_id, s)) for r in found for s in r.source_ids}
    assert sum(frozenset((i, i + 1)) in pairs for i in range(0, 600, 2)) >= 0.97 * 300
    assert all(max(p) - min(p) == 1 and min(p) % 2 == 0 for p in pairs)


def test_chains_rise_in_both_texts():
    matches = [(10, 110), (30, 130), (50, 20), (60, 160), (5_000, 9_000), (5_020, 9_020)]
    assert sorted(passages.chain(matches)) == [[(10, 110), (30, 130), (60, 160)], [(5_000, 9_000), (5_020, 9_020)]]


def test_toxic_documents_that_were_held_out_are_found(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        text, toxic = words(rng, 40), i % 5 == 0
        if toxic:  # stand-ins for insults
            text[rng.randrange(40)], text[rng.randrange(40)] = rng.choice(["badword", "worseword"]), "badword!"
        rows.append((i, " ".join(text), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in toxicity.score(data.where("doc_id >= 600"), model).collect()}
    assert all((scores[i] >= toxicity.TOXIC_FROM) == bool(t) for i, _, t in rows if i >= 600)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())


def test_noise_is_less_likely_than_trusted_text(spark, nothing):
    rng = random.Random(4)
    # Few letters, so that the trusted rows show all runs of them.
    rows = [(i, " ".join(words(rng, rng.randint(5, 80), "abc")), "en" if i % 2 else None) for i in range(400)]
    noise = [(1000, "### ".join(words(rng, 50)), "en"), (1001, "spam " * 60, "en"), (1002, " ".join(words(rng, 50)).upper(), None)]
    odd = [(1003, None, "en"), (1004, "", None), (None, "abc def", "xx")]
    docs = spark.createDataFrame(rows + noise + odd, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 400, 3)] + [(None,)], "doc_id long")
    out = language_model.text_quality(docs, trusted, ["doc_id", "lang"]).collect()
    accepted = {r.doc_id for r in out if r.accepted}
    assert len(out) == docs.count() and not accepted & {1000, 1001, 1002, 1003, 1004}
    assert len(accepted & set(range(400))) >= 396
    assert language_model.text_quality(nothing, trusted, ["doc_id", "lang"]).count() == 0


def chained(rng, n):
    """A text in a made-up language in which any of 60 words is followed by one of three."""
    at, out = rng.randrange(60), []
    for _ in range(n):
        out.append(f"w{chr(97 + at % 26)}{chr(97 + at // 26)}")
        at = (at * 7 + rng.choice((1, 11, 29))) % 60
    return out


def test_good_words_in_random_order_and_random_letters_of_any_script_are_rejected(spark):
    rng = random.Random(12)
    good = [(i, " ".join(chained(rng, rng.randint(40, 120))), "en") for i in range(300)]
    mixed = [(1000 + i, " ".join(rng.sample(text.split(), len(text.split()))), "en") for i, text, _ in good[:100]]
    letters = [(2000 + i, " ".join(words(rng, 60, alphabet)), "en") for i, alphabet in enumerate(["абвгдежз", "αβγδεζηθ", "天地玄黃宇宙"] * 10)]
    docs = spark.createDataFrame(good + mixed + letters, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(150)], "doc_id long")
    accepted = {r.doc_id for r in language_model.text_quality(docs, trusted, ["doc_id", "lang"]).collect() if r.accepted}
    assert len(accepted & set(range(300))) >= 297 and not accepted & set(range(2000, 2030))
    assert len(accepted & set(range(1000, 1100))) <= 5


@pytest.mark.parametrize("first,second", [("bdgkmnprst", "aeiou"), ("бвгдклмнпр", "аеиоу"), ("βγδζκλμνπρ", "αεηιο")])
def test_unknown_words_are_told_by_their_letters_in_any_script(spark, first, second):
    rng = random.Random(15)

    def text(scrambled=False):
        made = ["".join(rng.choice(first) + rng.choice(second) for _ in range(rng.randint(2, 7))) for _ in range(60)]
        return " ".join("".join(rng.sample(word, len(word))) if scrambled else word for word in made)

    docs = spark.createDataFrame([(i, text(i >= 400), "xx") for i in range(460)], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(300)], "doc_id long")
    accepted = {r.doc_id for r in language_model.text_quality(docs, trusted, ["doc_id", "lang"]).collect() if r.accepted}
    assert len(accepted & set(range(400))) >= 396 and not accepted & set(range(400, 460))


def test_costs_of_words_equal_those_of_a_plain_version(spark):
    rng = random.Random(13)
    texts = [chained(rng, 50) for _ in range(80)] + [["waa"], []]
    texts.append(texts[0])
    docs = spark.createDataFrame([(i, " ".join(text), "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 60").select("lang", "text")
    found = {r.doc_id: r for r in language_model.word_costs(docs, trusted, language_model.train(trusted)).collect()}
    single, pairs = Counter(w for t in texts[:60] for w in t), Counter(p for t in texts[:60] for p in zip(t, t[1:]))
    total, k = sum(single.values()) + 1, language_model.BACKOFF

    def bits(text, counts):
        after = ((counts[a, b] + k * single[b] / total) / (single[a] + k) for a, b in zip(text, text[1:]))
        return -sum(map(math.log2, after)) - sum(math.log2(single[w] / total) for w in text[:1])

    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].words == len(text)
        assert abs(found[i].bits - bits(text, pairs)) < 0.1
        others = Counter({p: n - Counter(zip(text, text[1:]))[p] for p, n in pairs.items()})
        assert abs(found[i].bits_by_others - bits(text, +others)) < 0.1


def test_every_language_has_its_own_model_and_limit(spark):
    rng = random.Random(8)
    # Made-up languages, each with letters of its own. More of them than the models that are in memory at once.
    letters = {"l1": "abc", "l2": "def", "l3": "ghi", "l4": "jkl", "l5": "mno"}
    rows = [(100 * n + i, " ".join(words(rng, 40, own)), lang) for n, (lang, own) in enumerate(letters.items()) for i in range(60)]
    foreign = [(1000 + n, " ".join(words(rng, 40, "abc" if n else "def")), lang) for n, lang in enumerate(letters)]
    docs = spark.createDataFrame(rows + foreign + [(2000, "abc", None), (2001, "abc", "l6")], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i, _, _ in rows], "doc_id long")
    found = {size: {r.doc_id: (r.perplexity, r.highest, r.accepted)
                    for r in language_model.text_quality(docs, trusted, ["doc_id", "lang"], *size).collect()} for size in ((), (2,))}
    assert found[()] == found[2,] and len(found[()]) == docs.count()
    assert not any(found[2,][i][2] for i, _, _ in foreign) and all(found[2,][i][2] for i, _, _ in rows)
