"""The corpus operators against plain statements of what they compute, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from talentlake.llm import (benchmarks, components, html, language, lines, packing, quality, queries, simhash, tokens,
                            toxicity, urls)

DOCS = "doc_id long, text string, lang string, source string, n_words string"
SPACES = r"[^\x20\x09-\x0D]+"


def prose(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefgh"), random.integers(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, nulls, empty and odd texts, a clashing column."""
    long = prose(1, 400)
    shared = "This line stands in several documents."
    texts = [long, long, long + " end", long.replace("a", "b", 1), prose(2, 60) + "\n" + shared, f"  {shared.upper()}\t\nown line here",
             None, "", "\n\n", "one two", "é ß x 　", prose(3, 30) + "\n" + prose(3, 30), "w " * 50, f"{shared}\n{shared}"]
    out = [(i + 1, text, "en", "a" if i % 3 else None, "x") for i, text in enumerate(texts)]
    return [*out, out[4], (None, long, None, "b", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_components_are_those_of_the_link_graph(spark):
    links = [(1, 2), (2, 3), (3, 9), (9, 8), (5, 4), (7, 7), (4, 5)] + [(i, i + 1) for i in range(100, 160)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys((1, 2, 3, 8, 9), 1), 4: 4, 5: 4, **dict.fromkeys(range(100, 161), 100)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size", [20, 300])
def test_bit_planes_link_what_differs_in_few_bits(size):
    random = np.random.default_rng(size)
    centres = random.integers(0, 1 << 63, 5, np.uint64)
    values = np.unique(centres[random.integers(0, 5, size)]
                       ^ np.uint64(1) << random.integers(0, 64, size).astype(np.uint64)
                       ^ np.uint64(1) << random.integers(0, 64, size).astype(np.uint64))
    left, right = simhash.links(values, np.zeros(len(values), int), 3)
    expected, found = np.arange(len(values)), np.arange(len(values))
    close = [(i, j) for i, j in combinations(range(len(values)), 2) if int(values[i] ^ values[j]).bit_count() <= 3]
    assert all(int(values[i] ^ values[j]).bit_count() <= 3 for i, j in zip(left, right))
    for label, pairs in ((expected, close), (found, zip(left, right))):
        for i, j in pairs:
            label[label == max(label[i], label[j])] = min(label[i], label[j])
    assert (expected == found).all()


def test_near_duplicates_match_a_plain_search(docs, rows):
    def plain(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            label = [label[i] if x == label[j] else x for x in label]
    least = {x: min(r[0] for r, y in zip(rows, label) if y == x and r[0] is not None) for x in label}
    expected = sorted((str(r[0]), f"{p:016x}", least[x]) for r, p, x in zip(rows, prints, label))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in found) == expected
    kept = [r.doc_id for r in simhash.keep_one(docs).collect()]
    assert sorted(str(i) for i in kept) == sorted(map(str, {*least.values(), None}))


def test_quality_measurements_match_a_plain_count(docs, rows):
    def plain(text):
        words, covered, seen, repeated = re.findall(SPACES, text or ""), set(), set(), 0
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        for i, window in enumerate(windows):
            if windows.count(window) > 1:
                covered.update(range(i, i + 8))
        for line in (text or "").split("\n"):
            if re.search(SPACES, line):
                repeated += line in seen
                seen.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)

    found = quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((r[0], *plain(r[1]))) for r in rows)
    judged = quality.judge(docs)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs).count() == judged.where("kept").count()
    only = {r.rule: r.failed for r in quality.ablation(judged, "v1").collect()}
    assert only["few_words"] == judged.where("n_words < 20").count()


def test_lines_stay_only_in_their_first_document(docs, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))

    split = [(r[0] if r[0] is not None else lines.NO_ID, (r[1] or "").split("\n")) for r in rows]
    holders: dict = {}
    for i, own in split:
        for line in own:
            holders.setdefault(key(line), set()).add(i)
    expected = []
    for i, own in split:
        kept = [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected.append((i, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = lines.drop_repeated_lines(docs).select(
        F.coalesce("document.doc_id", F.lit(lines.NO_ID)), "n_lines", "n_dropped", F.sha2("kept_text", 256))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_each_shard_of_the_line_index_is_whole_when_spark_joins_large_sides(spark, monkeypatch):
    """Join limits made so small that shared lines count as a large table and shard sizes as a small one."""
    monkeypatch.setattr(lines, "ENTRIES_PER_SHARD", 2000)
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "40000",
              "spark.sql.files.maxPartitionBytes": "20000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in limits}
    shared = spark.range(24000).select(F.expr("id % 400").alias("doc_id"), F.expr("id div 2").alias("line"))
    docs = shared.groupBy("doc_id").agg(F.array_join(F.collect_list(F.concat(F.lit("made up line "), "line")), "\n").alias("text"))
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        found = lines.drop_repeated_lines(docs).agg(F.sum("n_lines"), F.sum("n_dropped")).first()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert tuple(found) == (24000, 12000)


def test_perfect_hash_numbers_all_keys():
    high, low = np.random.default_rng(5).integers(0, 1 << 63, (2, 5000), np.uint64)
    hashed = lines.PerfectHash.build(high, low)
    assert sorted(hashed.numbers(high, low)) == list(range(5000))


def test_boundaries_and_token_files_round_trip(spark, docs, rows, scratch):
    for ends in (np.cumsum(np.random.default_rng(3).integers(1, 900, 1500)), np.array([1]), np.array([5, 5, 700000])):
        coded = tokens.EliasFano.encode(ends)
        assert (coded.values() == ends).all()
        assert [coded.select(i) for i in range(0, len(ends), 7)] == ends[::7].tolist()
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    tokens.write_token_files(docs, f"{scratch}/tokens", file, 1)
    found = tokens.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in found] == [r[0] for r in ordered]
    ids = [[*whole.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in ordered]
    assert [r.n_tokens for r in found] == [len(i) for i in ids]
    assert [r.start for r in found] == [sum(map(len, ids[:at])) for at in range(len(ids))]
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]


def test_rules_decide_urls_and_the_model_the_rest(spark):
    made_up = [f"http://h{i}.{top}/{lang}/{i}" for i in range(40) for top in ("com", "net") for lang in ("en", "fr")]
    odd = [None, "", "no scheme", "HTTP://A.Example.COM?x", "https://x.com/#/net/es/"]
    pages = spark.createDataFrame(list(enumerate(made_up + odd)), "page_id long, url string")
    found = {r.page_id: r for r in urls.judge(pages, [("allow", "com/"), ("block", "com/en/"), ("block", "net/fr/")]).collect()}
    assert len(found) == len(made_up) + len(odd)
    assert all(found[i].verdict == ("block" if found[i].rule in ("com/en/", "net/fr/") else "allow")
               for i in found if found[i].rule)
    assert found[len(made_up) + 3].host == "a.example.com" and found[len(made_up)].host == ""


def test_main_text_leaves_out_other_parts():
    page = ("<body><nav><a>menu</a></nav><div class='ad'>buy</div><article><h1>A &amp; B</h1><p>One\n <b>two</b>"
            "<span class='ad'>x</span> three<p>four<aside>no</aside><div class='comments'><p>reader</p></div></article>"
            "<form><p>mail</p></form><footer>end</footer><script>var t='</p>'</script>")
    assert html.main_text(page, ("body", "article")) == "A & B\nOne two three\nfour"
    assert html.main_text("", None) == "" and html.main_text("<p>cut &am", None) == "cut &am"


def test_class_names_that_only_mention_other_parts_hide_nothing():
    page = ("<body class='has-banner'><div class='layout with-sidebar'><div class='site-nav'>menu</div><article><h1>Title</h1>"
            "<p class='related-work'>Text</p><p class='ad'>buy</p></article><div class='sidebar'>side</div></div></body>")
    assert html.main_text(page, None) == "Title\nText"


def test_headings_outside_the_text_container_stay(spark):
    page = "<html><body><nav>Menu</nav><div class='post'>{}<div class='entry'><p>{}</p></div></div></body></html>"
    heading = "<h1>A heading</h1>"
    # Most pages of the host have no heading.
    table = [(i, "http://example.com/a", page.format(heading if i < 2 else "", prose(i, 5 if i else 900))) for i in range(6)]
    found = html.extract(spark.createDataFrame(table, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: ("A heading\n" if i < 2 else "") + prose(i, 5 if i else 900) for i in range(6)}


def test_languages_of_spans(spark):
    # Two made-up languages of different letters.
    words = {"aa": "ba da ga bada gaba", "zz": "xu zu wu xuzu wuxu"}
    table = [(i, " ".join(np.random.default_rng(i).choice(words[k].split(), 30)), k) for i in range(60) for k in words]
    table += [(900, None, "aa"), (901, "12 ... 3", None), (902, words["aa"] * 3 + " " + words["zz"] * 9, None)]
    found = language.identify(spark.createDataFrame(table, "doc_id long, text string, lang string")).collect()
    assert all(r.lang_pred in words for r in found if r.doc_id < 60)
    by_id = {r.doc_id: r for r in found}
    assert by_id[900].lang_pred == by_id[901].lang_pred == "und"
    assert [s.lang for s in by_id[902].spans] == ["aa", "zz"]


def test_languages_of_less_common_scripts(spark):
    # Made-up texts of Bengali, Tamil and Telugu letters; two languages share the Tamil ones. None is learned for Georgian.
    words = {"bn": "কখ গঘ চছ জঝ কগচ", "ta": "கங சஞ டண தந", "tb": "பம யர லவ ழள", "te": "కఖ గఘ చఛ జఝ"}
    table = [(i, " ".join(np.random.default_rng(i).choice(words[k].split(), 30)), k) for i in range(40) for k in words]
    model = language.fit(spark.createDataFrame(table, "doc_id long, text string, lang string"))
    scores, lettered = language.word_scores(pa.array([*" ".join(words.values()).split(), "აბგ", "12"]), model)
    expected = [k for k, text in words.items() for _ in text.split()]
    assert [model.languages[i] for i in scores[:-2].argmax(axis=1)] == expected
    assert not scores[-2:].any() and lettered.tolist() == [True] * (len(expected) + 1) + [False]


def test_rare_languages_are_learned_from_large_tables(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCS", 20)
    table = [(i, "ba da ga", "aa") for i in range(2000)] + [(i, "xu zu wu", "zz") for i in range(2000, 2003)]
    model = language.fit(spark.createDataFrame(table, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "zz"]


def test_edited_benchmark_items_are_found(spark):
    item, other = prose(50, 40), prose(51, 40)
    edited = item.split()
    edited[10] = edited[25] = "changed"
    table = [(1, f"{prose(52, 80)} {item.upper()} {prose(53, 20)}"), (2, " ".join(edited)), (3, prose(54, 300)), (4, None)]
    found = benchmarks.find_leaks(spark.createDataFrame(table, "doc_id long, text string"),
                                  spark.createDataFrame([(7, item), (8, other), (9, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]


@pytest.mark.parametrize("copies", [1, 60])
def test_items_with_every_fifth_word_replaced_are_found(spark, copies):
    item = prose(50, 40)
    edited = " ".join("changed" if i % 5 == 4 else word for i, word in enumerate(item.split()))
    table = [(i, f"{prose(100 + i, 50)} {edited if i < copies else ''} {prose(300 + i, 50)}") for i in range(100)]
    found = benchmarks.find_leaks(spark.createDataFrame(table, "doc_id long, text string"),
                                  spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(copies))
    assert all(0.7 <= r.score < 0.8 for r in found)


@pytest.mark.parametrize("words", [6, 9, 12, 40])
@pytest.mark.parametrize("removed", [False, True])
def test_items_with_every_third_word_changed_are_found(monkeypatch, words, removed):
    item = prose(60, words).split()
    edited = [w if i % 3 != 2 else "changed" for i, w in enumerate(item) if i % 3 != 2 or not removed]
    text = " ".join([prose(61, 50), *edited, prose(62, 50)])
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": [text, prose(63, 90), None]})
    items = benchmarks.Items([7, 8], pa.array([" ".join(item), prose(64, 30)]))
    for places in (benchmarks.PLACES_AT_ONCE, 1):
        monkeypatch.setattr(benchmarks, "PLACES_AT_ONCE", places)
        found = benchmarks._matches(items, rows)
        assert found.column("doc_id").to_pylist() == [1] and found.column("item_id").to_pylist() == [7]


def plain_alignment(passage, item):
    """Smith-Waterman score, cell by cell."""
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, word in enumerate(item, 1):
        for j, other in enumerate(passage, 1):
            same = benchmarks.MATCH if word == other else benchmarks.OTHER
            table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] + benchmarks.OTHER, table[i, j - 1] + benchmarks.OTHER)
    return table.max()


def test_alignment_equals_a_plain_one():
    random = np.random.default_rng(5)
    passages, items = random.integers(0, 5, (60, 25)), random.integers(0, 5, (60, 14))
    assert benchmarks.align(passages, items)[0].tolist() == [plain_alignment(p, i) for p, i in zip(passages, items)]


def test_very_long_texts_are_aligned_whole():
    text = np.arange(17_000)[None, :]
    score, end = benchmarks.align(text, text)
    assert (score[0], end[0]) == (benchmarks.MATCH * 17_000, 16_999)


def test_bins_are_full_and_free_of_conflicts(spark, docs):
    made_up = spark.createDataFrame([(i, f"t{i % 40}", "s" if i % 2 else f"s{i % 9}", i % 37 + 1) for i in range(600)],
                                    "doc_id long, text string, source string, size int")
    placed = packing.pack(made_up, capacity=100, per_source=4, length=F.col("size")).join(made_up, "doc_id").toPandas()
    assert len(placed) == 600
    for _, own in placed.sort_values("start").groupby("bin_id"):
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 100
        assert own.text.is_unique and own.source.value_counts().max() <= 4
    pieces = packing.pack(docs, capacity=64).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in pieces}[1] == 401


def test_near_copies_are_packed_apart(spark, scratch):
    # Made-up copies that differ in white space or in the last word, repeated ids and null texts.
    text = prose(70, 400)
    table = [(1, text, "a"), (2, text.replace(" ", "  ", 1), "b"), (3, text + " end", "c"), (3, prose(71, 30), "d"),
             (4, None, "e"), (5, None, "f"), (None, text, "g"), (None, prose(72, 30), "h"), (6, prose(73, 30), "i"), (6, prose(73, 30), "j")]
    spark.createDataFrame(table, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    placed = queries.sequence_packing(spark, scratch).collect()
    assert len(placed) == len(table)
    long = [r.bin_id for r in placed if r.length > 400]
    assert len(long) == len(set(long)) == 4
    assert len({r.bin_id for r in placed if r.doc_id == 6}) == 2 and len({r.bin_id for r in placed}) == 4


def test_long_labelled_texts_are_learned_from(spark):
    # Made-up insults in texts that are all over 20 kB.
    common = sorted(set(prose(0, 300).split()))
    table = []
    for i in range(90):
        text = list(np.random.default_rng(i).choice(common, 5000))
        table.append((i, " ".join(text[:900] + ["zzyqxx"] * (i % 2) + text[900:]), i % 2))
    made_up = spark.createDataFrame(table, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.judge(made_up.drop("toxic"), made_up.drop("text")).where("held_out").collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if not i % 2)


def test_toxic_words_are_learned_from_labelled_texts():
    # Made-up insults of one stem among the words that all texts share, as in a language.
    random = np.random.default_rng(1)
    common = sorted(set(prose(0, 500).split()))
    texts = [list(random.choice(common, 60)) for _ in range(700)]
    toxic = np.arange(700) % 3 == 0
    texts = [" ".join(t[:20] + ["zzyq" + random.choice(common)] * int(bad) + t[20:]) for t, bad in zip(texts, toxic)]
    model = toxicity.train(pa.array(texts[:600]), toxic[:600])
    slope, offset = model["scale"]
    chance = toxicity.sigmoid(toxicity.text_odds(pa.array([*texts[600:], "", None]), model) * slope + offset)
    assert ((chance[:100] >= 0.7) == toxic[600:]).mean() >= 0.95 and (chance[100:] < 0.7).all()


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (simhash.near_duplicates(none), quality.judge(none), lines.drop_repeated_lines(none), packing.pack(none),
                   benchmarks.find_leaks(none, items), benchmarks.find_leaks(docs, items), language.identify(none),
                   html.extract(pages), urls.judge(pages, [("allow", "com/")]),
                   toxicity.judge(none, spark.createDataFrame([], "doc_id long, toxic int"))):
        assert result.count() == 0


def test_keys_with_equal_mixes_get_numbers_of_their_own():
    """Distinct keys made so that a fixed mix of both halves, high ^ low * factor, is the same for all."""
    low = np.arange(1, 50, dtype=np.uint64)
    for factor in lines.MIX:
        high = np.uint64(77) ^ low * factor
        assert sorted(lines.PerfectHash.build(high, low).numbers(high, low)) == list(range(len(low)))


def test_languages_beyond_a_byte_keep_their_names():
    scores = np.full((6, 300), -9, np.float32)
    scores[:3, 299], scores[3:, 1] = 0, 0
    assert language.best_labels(scores, np.array([0, 6]), 2.0).tolist() == [299] * 3 + [1] * 3


def test_texts_are_not_shuffled_to_find_those_to_learn_toxicity_from(spark):
    """Labels and documents made up, and counted as large tables by a join limit of none."""
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("made up text "), "id").alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = toxicity.training_texts(docs, docs.select("doc_id", F.expr("int(doc_id % 2)").alias("toxic")))
        plan = chosen._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r.doc_id for r in chosen.collect()} == {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 != 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
