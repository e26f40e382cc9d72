"""Corpus operators against brute-force versions on small, made-up texts."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from playcf.llm import decontamination, exact_duplicates, language, mixing, near_duplicates
from playcf.llm import quotations, repeated_passages, secret_scan, shards, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber birch cedar delta ember flint grove heath inlet joist knoll larch maple north ochre pearl quartz ridge slate thorn".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows(found, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in found.collect()}


@pytest.fixture(scope="module")
def texts():
    """Copies, edited copies, shared passages, and odd texts: null, empty, one letter, very long."""
    base, shared = prose(1, 120), prose(2, 40)
    edited = [base.replace(" ", " x ", 1 + k).replace(" x ", " ", k) for k in range(4)]
    return [
        base, base.upper(), base, *edited, prose(3, 60) + " " + shared, "Ünï " + shared + " " + prose(4, 50),
        shared, None, "", "a", " \t\n", "ab " * 400, prose(5, 30_000), prose(6, 9), "The the THE the", "é" * 80, "é" * 90,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    digests = exact_duplicates.text_digests(docs)
    found = {bytes(r.digest): (r.keep_id, r.group_size) for r in exact_duplicates.update_index(None, digests).collect()}
    expected = {}
    for i, t in enumerate(texts):
        key = hashlib.sha256(lower(t).encode()).digest()
        expected[key] = (i, expected.get(key, (0, 0))[1] + 1)
    assert found == expected


def test_index_forgets_a_text_with_its_last_document(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "One"), (3, "one"), (4, "two"), (5, None)], "doc_id long, text string")
    digests = exact_duplicates.text_digests(docs).cache()
    of = {r.doc_id: bytes(r.digest) for r in digests.collect()}
    sizes = lambda index: {bytes(r.digest): r.group_size for r in index.collect()}
    index = exact_duplicates.update_index(None, digests)
    fewer = exact_duplicates.update_index(index, digests.where("false"), digests.where("doc_id in (1, 3, 4)"))
    assert sizes(fewer) == {of[2]: 1, of[5]: 1}
    again = exact_duplicates.update_index(fewer, digests.where("doc_id in (3, 4)"), digests.where("doc_id in (2, 4)"))
    assert sizes(again) == {of[3]: 1, of[4]: 1, of[5]: 1}


def test_cuckoo_index_grows_from_its_stored_keys():
    keys = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    index = exact_duplicates.CuckooIndex(1)
    for k in keys:
        index.insert([k])
    assert all(index.get(k) for k in keys) and index.get(b"\0" * 32) is None
    assert all(index.remove(k) for k in keys[:1000]) and not index.remove(keys[0])
    assert len(list(index)) == 2000 and index.get(keys[1000])


def assert_groups_match_all_pairs(docs, texts, words):
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", lower(t))
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = rows(near_duplicates.near_duplicate_groups(docs, words), "n_shingles", "component_id", "kept")
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_all_pairs(docs, texts, words):
    assert_groups_match_all_pairs(docs, texts, words)


def replaced(random, words, n):
    """``words`` with ``n`` of them replaced by random numbers."""
    places = set(random.sample(range(len(words)), n))
    return [str(random.randrange(5000)) if k in places else w for k, w in enumerate(words)]


def test_copies_of_copies_join_their_group(spark):
    """The heavier edits are alike to a light copy, but not to the original, which the light copies hang on."""
    rnd = random.Random(120)
    original = [str(rnd.randrange(5000)) for _ in range(200)]
    light = [replaced(rnd, original, rnd.randint(1, 3)) for _ in range(120)]
    texts = [" ".join(w) for w in [original, *light, *(replaced(rnd, rnd.choice(light), 5) for _ in range(120))]]
    assert_groups_match_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts, 4)


def test_form_letters_pair_up(spark):
    """All letters share a frame that alone doesn't make them alike."""
    rnd = random.Random(150)
    frame, texts = [str(rnd.randrange(5000)) for _ in range(160)], []
    for _ in range(150):
        fields = [str(rnd.randrange(5000)) for _ in range(20)]
        texts += [" ".join(frame + replaced(rnd, fields, 3)) for _ in range(2)]
    assert_groups_match_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts, 4)


def test_repeated_passages_match_a_scan_of_all_positions(docs, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        covered, own = bytearray(len(data)), [data[p : p + 50] for p in range(len(data) - 49)]
        for p, passage in enumerate(own):
            if passage in seen:
                covered[p : p + 50] = b"\1" * 50
        seen.update(own)
        if any(covered):
            expected[i] = (bytes(b for b, c in zip(data, covered, strict=True) if not c),)
    found = {i: (bytes(k),) for i, (k,) in rows(repeated_passages.remove_repeats(docs), "kept").items()}
    assert found == expected


@pytest.mark.parametrize("common", [0, 3, 20_000])
def test_repeated_passages_are_found_whatever_the_number_of_stretches_of_an_anchor(docs, texts, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    test_repeated_passages_match_a_scan_of_all_positions(docs, texts)


def test_contamination_matches_a_window_search(spark, docs, texts):
    items = {"7": " ".join(texts[0].split()[20:45]), "10": "ochre! pearl", "9": None, "8": ""}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    expected = {}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for i, t in enumerate(texts):
        words, hit, names = split(t), set(), set()
        for name, item in items.items():
            item = split(item)
            n = min(len(item), 10)
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(name)
        expected[i] = (len(words), len(hit), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest())
    assert rows(decontamination.find_contamination(docs, benchmark), "n_words", "n_hit", "items_sha256") == expected
    cleaned = decontamination.remove_contamination(docs, benchmark.where("item_id = '7'"))
    assert cleaned.columns == docs.columns
    assert decontamination.find_contamination(cleaned, benchmark.where("item_id = '7'")).where("contaminated").isEmpty()


def test_a_new_shard_takes_rows_only_into_itself(spark):
    placed = spark.range(20_000).select(*(shards.place(F.col("id"), shards.even_tree(n)).alias(f"of{n}") for n in range(1, 14))).cache()
    for n in range(1, 13):
        assert placed.where(f"of{n + 1} != of{n} and of{n + 1} != {n}").isEmpty()
        sizes = [r["count"] for r in placed.groupBy(f"of{n}").count().collect()]
        assert len(sizes) == n and max(sizes) < 1.25 * min(sizes)


def test_a_changed_weight_moves_rows_only_through_its_shard(spark):
    tree = shards.even_tree(8)
    heavier = [s._replace(weight=2.0) if s.shard == 0 else s for s in tree]
    placed = spark.range(20_000).select(shards.place(F.col("id"), tree).alias("old"), shards.place(F.col("id"), heavier).alias("new"))
    assert placed.where("new != old and new != 0").isEmpty()
    assert 1.7 < placed.where("new = 0").count() / placed.where("old = 0").count() < 1.9


def test_document_shards_grow_by_one(spark, docs, texts, work_dir):
    docs.write.parquet(f"{work_dir}/documents.parquet")
    found = {r.doc_id: r for r in shards.document_shards(spark, work_dir, 3).collect()}
    grown = {r.doc_id: r.shard for r in shards.document_shards(spark, work_dir, 4).collect()}
    assert {i: r.grown_shard for i, r in found.items()} == grown and len(grown) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(data) + 1, zlib.crc32(data))
    for shard in range(3):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_numbers_have_no_gaps(docs):
    found = shards.number_rows(shards.shard_documents(docs, shards.even_tree(2)), "shard", ["doc_id"], "slot")
    for shard in (0, 1):
        slots = sorted(r.slot for r in found.where(F.col("shard") == shard).collect())
        assert slots == list(range(len(slots)))


def test_raked_weights_meet_all_targets(spark):
    cells = spark.createDataFrame([(s, lang, "t", 10.0 + 90 * s * lang) for s in range(3) for lang in range(3)], "source long, lang long, topic string, tokens double")
    raked = mixing.rake(cells, temper=0.0).collect()
    for k in range(3):
        assert sum(r.weight for r in raked if r.source == k) == pytest.approx(1 / 3, rel=0.02)
        assert sum(r.weight for r in raked if r.lang == k) == pytest.approx(1 / 3, rel=0.02)


def test_a_scarce_cell_stays_whole_and_shrinks_no_other(spark):
    cells = [("a", 6e6, 0.5), ("b", 4e6, 0.4), ("scarce", 50.0, 0.1), ("shut out", 100.0, 0.0)]
    rates = mixing.sampling_rates(spark.createDataFrame(cells, "source string, tokens double, weight double"), 0.5).collect()
    of = {r.source: r.probability for r in rates}
    assert of["scarce"] == 1 and of["shut out"] == 0
    assert sum(r.probability * r.tokens for r in rates) == pytest.approx(0.5 * (1e7 + 150))
    assert of["a"] * 6e6 / (of["b"] * 4e6) == pytest.approx(0.5 / 0.4)


def test_sampling_keeps_the_columns(docs):
    sampled = mixing.sample_documents(docs)
    assert sampled.columns == docs.columns and sampled.count() <= docs.count()


def test_language_of_unseen_texts(spark):
    letters = {"aa": "bcdf aeiou", "bb": "lmnp aeiou"}
    made = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + k).choices(letters[lang], k=5)) for k in range(30))
    labelled = spark.createDataFrame([(i, made(lang, i), lang) for i in range(200) for lang in letters], "doc_id long, text string, lang string")
    model = language.train(labelled)
    tests = spark.createDataFrame([(1, made("aa", 900)), (2, made("bb", 901)), (3, None), (4, "12 34"), (5, "")], "doc_id long, text string")
    assert {i: x for i, (x,) in rows(language.identify(tests, model), "lang_pred").items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_toxicity_of_unseen_texts(spark):
    """The insult is made up for the test."""
    bad = lambda i: prose(i, 40) + (" grumblewort" if i % 4 == 0 else "")
    docs = spark.createDataFrame([(i, bad(i)) for i in range(400)] + [(400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0), int(i % 4 == 0)) for i in range(300)], "doc_id long, junk int, toxic int")
    chain = toxicity.train(docs, labels, ["junk", "toxic"])
    found = rows(toxicity.score_toxicity(docs, chain, ["junk", "toxic"]), "toxic")
    assert sum(found[i][0] == (i % 4 == 0) for i in range(300, 400)) >= 97 and not found[400][0]


def test_secret_patterns_in_code_points(spark):
    """All credentials here are made up for the test."""
    text = "é Token: 'abcdefgh1' AKIAABCDEFGHIJKL password=short " + "0af3" * 8
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = rows(secret_scan.find_secrets(docs), "n_assign", "n_access", "n_hex", "spans")
    spans = [("assign", "Token: 'abcdefgh1"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0af3" * 8)]
    assert found[1] == (1, 1, 1, ",".join(f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in spans))
    assert found[2] == found[3] == (0, 0, 0, "")


def test_replies_follow_what_they_quote(spark):
    """The messages are made up for the test."""
    first, second = "The amber ridge is closed today.", "Is the northern inlet open then?"
    messages = [
        (1, 0, "user", first), (1, 1, "user", "An unrelated question about maple syrup."),
        (1, 2, "assistant", f"Ann wrote:\n> The amber ridge\n> is closed today.\n{second}"),
        (1, 3, "user", f"> > {first}\n> {second}\nIt is."), (2, 0, "user", None), (None, 0, None, ""),
    ]
    found = quotations.link_quotations(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).collect()
    of = {(r.conv_id, r.turn): r for r in found}
    assert len(found) == 6 and (of[1, 2].text, of[1, 3].text) == (second, "It is.")
    assert [(of[1, t].parent_turn, of[1, t].thread_turn, of[1, t].depth) for t in range(4)] == [(None, 0, 0), (None, 1, 0), (0, 0, 1), (2, 0, 2)]


def test_a_quoted_short_answer_is_the_parent(spark):
    """The messages are made up for the test."""
    question = "Is the northern inlet open today?"
    messages = [(1, 0, "user", question), (1, 1, "user", f"> {question}\nYes. It is."), (1, 2, "user", f"> > {question}\n> Yes.\n> It is.\nThanks!")]
    found = quotations.link_quotations(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.parent_turn, r.depth) for r in found] == [(0, None, 0), (1, 0, 1), (2, 1, 2)]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([("1", "one two")], "item_id string, text string")
    for found in (
        exact_duplicates.update_index(None, exact_duplicates.text_digests(none)), near_duplicates.near_duplicate_groups(none),
        repeated_passages.remove_repeats(none), decontamination.find_contamination(none, items), mixing.sample_documents(none),
        language.identify(none, language.train(none)), secret_scan.find_secrets(none), shards.shard_documents(none, shards.even_tree(2)),
    ):
        assert found.count() == 0
