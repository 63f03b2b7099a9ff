"""Corpus operators against brute force, on small rows made up for these tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (hamming_search, html_extract, language_id, license_scan, line_dedup, mixing,
                            packing, personal_data, quality_rules, simhash)
from marketlens.llm.common import running_total
from marketlens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size long"
WORDS = "amber birch cedar delta ember fjord grove heath inlet juniper knoll larch meadow north oak pine".split()


def prose(seed, words=80):
    draws = random.Random(seed)
    return " ".join(draws.choice(WORDS) + draws.choice(["", "s", "ed", "ing"]) for _ in range(words))


def frame(spark, texts, source=lambda i: f"s{i % 2}"):
    rows = [(i, text, None, source(i), None, None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "one", prose(1), prose(1), prose(2, 5000), "!!! ### $$$", "\n".join([prose(3, 9)] * 40)]


@pytest.mark.parametrize("operator", [
    quality_rules.quality_verdicts, quality_rules.keep_good_documents, line_dedup.without_repeated_lines,
    simhash.near_duplicates, simhash.keep_one_per_group, mixing.mix_sources, mixing.mixed_documents,
    license_scan.scan_licenses, personal_data.find_personal_data])
def test_odd_and_empty_tables(spark, operator):
    docs = frame(spark, ODD, lambda i: None if i % 3 else "s")
    assert operator(docs.union(docs)).count() > 0
    assert operator(docs.limit(0)).count() == 0


def test_text_statistics(spark):
    text = "a b c a b c\nx y\nx y\n \n"
    row = quality_rules.with_text_statistics(frame(spark, [text])).first()
    assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (10, 10, 1, 6)


def test_habits_of_a_host_decide_doubtful_documents(spark):
    noisy = " ".join(word + "###" for word in prose(5).split())
    docs = frame(spark, [prose(i) for i in range(300)] + [noisy] * 101,
                 lambda i: "clean" if i < 299 or i == 300 else "noisy")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert set(range(299)) <= kept and not kept & set(range(301, 401))


def test_mix_meets_its_budgets(spark):
    docs = frame(spark, [prose(i, 20 + i) for i in range(90)], lambda i: "abc"[0 if i < 60 else 1 + i % 2])
    mix = mixing.mix_sources(docs).toPandas()
    for _, rows in mix.groupby("source"):
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= 1
    assert (mix["taken"] <= 3 * mix["size"]).all()
    assert mixing.share_out([10, 1000, 1000], [5, 2, 1], 3) == pytest.approx([30, 1320, 660])
    words = mixing.mixed_documents(docs).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == mix["taken"].sum()


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, "café \U0001f600 <|endoftext|> it's 12\r\n\n x"]
    packed = packing.packed_documents(frame(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    pieces = packed.toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048


def test_patterns_use_the_whole_histogram():
    draws = random.Random(4)
    histogram = {size: draws.randint(1, 50) for size in draws.sample(range(1, 65), 40)}
    left = dict(histogram)
    for count, pattern in packing.packing_patterns(histogram, 64):
        assert sum(pattern) <= 64
        for size in pattern:
            left[size] -= count
    assert not any(left.values())


def test_a_hot_short_length_fills_its_sequences():
    # 10 sequences take two short pieces each; 102 of the other 9,980 fit in one.
    patterns = packing.packing_patterns({2000: 10, 20: 10_000}, 2048)
    assert sum(count for count, _ in patterns) == 10 + 98


def test_close_fingerprints_are_all_linked(spark):
    draws = random.Random(9)
    values = [draws.getrandbits(64) - 2**63 for _ in range(60)]
    for value in values[:40]:
        for bit in draws.sample(range(63), draws.choice([1, 2, 3, 4])):
            value ^= 1 << bit
        values.append(value)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    wanted = {(a, b) for a in values for b in values if a < b and ((a ^ b) & 2**64 - 1).bit_count() <= 3}
    assert {tuple(r) for r in simhash.close_pairs(table).collect()} == wanted


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_one_of_similar_lines_stays(spark):
    line, other = prose(1, 60), prose(2, 60)
    changed = line.replace(line.split()[30], "changed", 1)
    docs = frame(spark, [f"{line}\nshort one\n{other}", f"{prose(4)}\n{changed}\nshort one", other, None])
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert texts == {0: f"{line}\nshort one\n{other}", 1: prose(4), 3: None}


def test_copies_of_lines_in_any_script_are_removed(spark):
    draws = random.Random(6)
    line, thai = ("".join(chr(draws.randrange(*script)) for _ in range(150))
                  for script in [(0x4E00, 0x9000), (0x0E01, 0x0E2F)])
    changed = f"{line[:70]}\u9100{line[71:]}"
    docs = frame(spark, [f"{line}\n\n{thai}\nyes", f"yes\n\n{prose(1)}\n{thai}", changed, "yes\nno"])
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert texts == {0: f"{line}\n\n{thai}\nyes", 1: f"\n{prose(1)}", 3: "no"}


def test_similar_lines_equal_a_full_comparison(spark):
    draws = random.Random(8)
    lines = []
    for family in range(12):
        words = prose(family, 60).split()
        for _ in range(25):
            changed = list(words)
            for at in draws.sample(range(60), draws.choice([1, 3, 5, 8])):
                changed[at] = prose(draws.random(), 1)
            lines.append(" ".join(changed))
    table = spark.createDataFrame([(line,) for line in set(lines)], "line string").select(
        "line", F.xxhash64("line").alias("line_id"))
    sets = {row.line_id: {row.line[at:at + 12] for at in range(len(row.line) - 11)} for row in table.collect()}
    roots = {i: i for i in sets}

    def root(i):
        return i if roots[i] == i else root(roots[i])

    linked = set()
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                linked |= {a, b}
                low, high = sorted((root(a), root(b)))
                roots[high] = low
    found = dict(map(tuple, line_dedup.similar_lines(table).collect()))
    assert found == {i: root(i) for i in linked} and len(set(found.values())) > 5


def test_texts_of_unlike_lines_with_a_common_passage_are_not_compared(spark):
    passage = prose(50, 30)
    table = spark.createDataFrame([(i, f"{prose(100 + i, 30)} {passage}") for i in range(60)], "line_id long, line string")
    members = table.selectExpr("0L band", "line_id", "0L low", "59L high")
    roots = spark.createDataFrame([], "node long, root long")
    pairs = line_dedup.pairs_between_components(members, roots, line_dedup.set_sketches(table))
    assert pairs.count() < 60


def test_licenses_with_errors():
    text = "Licensd under the GNU General Public Licence, version 3. Under the MIT License!"
    count, spans = license_scan.scan_text(text, license_scan.PHRASES, license_scan.NOTICES)
    assert count == 13
    assert [span[:5] for span in spans] == [("gpl-3", False, 0, 9, 2), ("mit", True, 9, 13, 0)]


def test_languages_of_held_out_texts(spark):
    tongues = {"xx": "ka lo mi tu re", "yy": "sch ung pf ei tz", "zz": "eau oi que aux ou"}

    def text(lang, seed):
        draws = random.Random(f"{lang}{seed}")
        return " ".join("".join(draws.choices(tongues[lang].split(), k=3)) for _ in range(12))

    rows = [(text(lang, i), lang) for lang in tongues for i in range(40)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    found = language_id.identify_languages(frame(spark, [text(lang, i) for lang in tongues for i in range(90, 99)]
                                                 + [None, "12 !"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == [lang for lang in tongues for _ in range(9)] + ["und"] * 2


def test_nearest_codes_equal_a_full_search(spark):
    draws = np.random.default_rng(3)
    vectors = np.concatenate([draws.normal(size=(300, 40)), np.ones((30, 40))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = hamming_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, 5).toPandas()
    bits = vectors > 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        apart = (bits != bits[query]).sum(axis=1)
        wanted = [i for i in np.lexsort((np.arange(len(bits)), apart)) if i != query][:5]
        assert own["vec_id"].tolist() == wanted and own["distance"].tolist() == apart[wanted].tolist()


def test_a_repeated_query_row_is_answered_once(spark):
    rows = [(i, [1.0 if i >> bit & 1 else -1.0 for bit in range(5)]) for i in range(20)]
    table = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>")
    found = hamming_search.nearest_neighbours(table, F.col("vec_id") == 0, 6).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.distance) for r in found] == [
        (1, 1, 1), (2, 2, 1), (3, 4, 1), (4, 8, 1), (5, 16, 1), (6, 3, 2)]


def test_personal_data_spans(spark):
    # Addresses and numbers are invented.
    text = "a@b.com_x@y.org 1.2.3.4.5 300.1.1.1 card 4111 1111 1111 1111, +1 (692) 555-7565 ("
    spans = personal_data.find_personal_data(frame(spark, [text])).first().spans
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [
        ("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (692) 555-7565")]


@pytest.mark.parametrize("page", [
    '<p>one</p><svg class="a" /><p>two</p><button>x</button><p>three</p>',
    "<p>one</p><button-group><p>two</p></button-group><p>three</p><script>x</script>",
    "<p>one</p><button><svg><path/></svg>x</button><p>two</p><object><p>three</p>",
    "<p>one</p><p>two</p><script src=/a/>x</script><p>three</p><style>x"])
def test_only_whole_raw_elements_are_dropped(page):
    assert html_extract.article_text(page, set()) == "one\ntwo\nthree"


def test_template_of_a_host_is_removed_beside_articles_only(spark):
    marked = ('<body><nav>menu</nav><main><h1>T{0} &amp; more</h1><p>Read in two minutes<article><h2>Summary</h2>'
              '<p>One<br>two {0}<div class="share-box">x</div></article></main><footer>f</footer>')
    plain = "<body><p>Welcome to our pages<p>Text {0}<p>All our pages are free</body>"
    pages = spark.createDataFrame(
        [(i, "http://h.example/a", marked.format(i)) for i in range(6)]
        + [(i, "http://plain.example/a", plain.format(i)) for i in range(10, 16)]
        + [(30, "http://other.example/", plain.format(30)), (31, None, None)],
        "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_extract.main_texts(pages).collect()}
    assert texts[3] == "T3 & more\nSummary\nOne two 3" and texts[12] == "Text 12" and texts[31] == ""
    assert texts[30] == "Welcome to our pages\nText 30\nAll our pages are free"
    assert html_extract.main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["a b" + " " * 2_000_000 + "c d", "x" + "\n" * 150_000, " " * 120_000 + "\x1c\n x"])
def test_very_long_white_space_is_tokenised_like_any_other(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ids = packing.token_ids(text, file.read())
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_licenses_in_a_very_long_text():
    notice = "é released under the mit license and "
    count, spans = license_scan.scan_text(notice * 50_000, license_scan.PHRASES, license_scan.NOTICES)
    assert count == 7 * 50_000
    assert {(span[1], span[2] % 7, span[3] - span[2]) for span in spans} == {(True, 2, 4), (False, 1, 5)}
    assert len(spans) == 100_000 and spans[-1][2] == count - 5


def test_a_license_ends_where_its_word_ends():
    labels = [[span[0] for span in license_scan.scan_text(text, license_scan.PHRASES, license_scan.NOTICES)[1]]
              for text in ("all rights reservedlyness", "all rights reservd", "small rights reserved")]
    assert labels == [[], ["all-rights-reserved"], []]


def test_exact_licenses_equal_a_word_by_word_search():
    draws = random.Random(12)
    vocabulary = "under the mit license apache version 2 cc by nc é".split()
    for _ in range(200):
        words = draws.choices(vocabulary, k=60) + draws.choice(list(license_scan.PHRASES)).split()
        text = "".join(word.title() + draws.choice(" ,\n-") for word in words)
        wanted = sorted((at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        _, spans = license_scan.scan_text(text.replace("É", "é"), license_scan.PHRASES, license_scan.NOTICES)
        assert sorted((span[2], span[0]) for span in spans if span[1]) == wanted


def test_text_statistics_equal_plain_python(spark):
    draws = random.Random(5)
    texts = ["".join(draws.choices(["a", "b", "é#", " ", "  ", "\n", "\t", "$x"], k=draws.choice([5, 60, 200])))
             for _ in range(150)]
    rows = quality_rules.with_text_statistics(frame(spark, texts)).collect()
    for row in rows:
        text = texts[row.doc_id]
        words = [word for word in re.split(r"[\x20\x09-\x0D]+", text) if word]
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {window for window, n in Counter(windows).items() if n > 1}
        repeated = {i + step for i, window in enumerate(windows) if window in often for step in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_fingerprints_equal_plain_python(spark):
    from xxhash import xxh64_intdigest

    texts = [None, "", "One two", "a b c a b c a b c", prose(3), "É é \x1c x\ty"]
    for row in simhash.near_duplicates(frame(spark, texts)).collect():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[row.doc_id] or "")
        words = [word for word in re.split(r"[\x20\x09-\x0D]+", lower) if word]
        cut = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in cut]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert row.fingerprint % 2**64 == wanted


def test_running_totals_shuffle_whole_rows_once(spark):
    groups = [None, "a", "b"]
    rows = spark.createDataFrame([(groups[i % 3], i, 1) for i in range(300)], "name string, id long, one int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        total = running_total(rows, "name", "one", ["id"], "rank")
        plan = total._jdf.queryExecution().executedPlan().toString()
        ranks = total.toPandas()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Rows by place; sums by range, by group and by place.
    assert plan.count("Exchange hashpartitioning") == 4
    for _, found in ranks.groupby("name", dropna=False):
        assert sorted(found["rank"]) == list(range(100))


def test_a_group_of_near_copies_is_linked_by_few_pairs(spark):
    lines = spark.range(200).select(F.lit(1).alias("band"), F.col("id").alias("line_id"))
    alike = F.struct(*[F.lit(0).cast("long").alias(f"part{i}") for i in range(8)])
    sketches = lines.select("line_id", F.lit(100).cast("long").alias("size"), alike.alias("sketch"))
    roots = spark.createDataFrame([], "node long, root long")
    pairs = line_dedup.likely_pairs(lines, roots, sketches)
    assert pairs.count() <= 400
    assert connected_components(pairs).select("root").distinct().count() == 1


def test_long_lines_that_share_two_thirds_are_told_apart_by_their_sketches(spark):
    common = prose(7, 90)
    table = spark.createDataFrame([(i, f"{common} {prose(200 + i, 20)}") for i in range(40)], "line_id long, line string")
    members = table.selectExpr("0L band", "line_id", "0L low", "39L high")
    roots = spark.createDataFrame([], "node long, root long")
    pairs = line_dedup.pairs_between_components(members, roots, line_dedup.set_sketches(table))
    sets = {r.line_id: {r.line[i:i + 12] for i in range(len(r.line) - 11)} for r in table.collect()}
    alike = [len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b]
    assert 0.6 < min(alike) and max(alike) < 0.8
    assert pairs.count() < len(alike) / 10
