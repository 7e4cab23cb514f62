"""The text operators against brute force and public tokenizer libraries, on small made-up rows.

The rows include null ids and texts, empty and wordless texts, repeated rows and clashing columns.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import byte_bpe, token_counts
from starmart.llm.decontamination import clean_documents, contaminated_documents
from starmart.llm.fingerprints import fingerprint_documents, signatures, similar_pairs, with_next
from starmart.llm.language_model import count_training, fit, gather, score_texts
from starmart.llm.licenses import scan_licenses
from starmart.llm import line_dedup
from starmart.llm.line_dedup import common_lines, patience_blocks, remove_repeated_passages
from starmart.llm.near_duplicates import merged_components, near_duplicate_groups, one_of_each_group
from starmart.llm.quality import score_quality
from starmart.llm.url_filter import judge_urls

random.seed(11)
SYLLABLES = ["ba", "to", "ri", "né", "lu", "sho", "ke", "mi", "Fa", "zu"]


def prose(n: int) -> list[str]:
    return [random.choice(["the", "of", "and"]) if random.random() < 0.3 else "".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(n)]


def made_up_rows() -> list[tuple[int | None, str | None, str]]:
    base = prose(60)
    rows = []
    for i in range(24):  # copies with more and more words changed
        words = list(base)
        for k in random.sample(range(60), i // 3):
            words[k] = f"w{i}x{k}"
        rows.append((i, " ".join(words), "a"))
    rows += [(100 + i, " ".join(prose(random.randint(1, 80))), "b") for i in range(25)]
    rows += [(200, None, "a"), (201, "", None), (202, " \n\t ", "b"), (203, "one", "b"), (204, "one", "b"), (204, "one", "b"), (None, rows[3][1], None)]
    return rows


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with a column named as one that the operators make by themselves."""
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, source string").withColumn("node", F.lit(1)).cache()


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    w = words(text, r"[^\x20\x09-\x0D]+")
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_match_all_pairs(documents, width):
    sets = [shingles(text, width) for _, text, _ in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(ROWS, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted((str(r[0]), len(s), smallest[g]) for r, s, g in zip(ROWS, sets, group))
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, width, 80).collect())
    assert got == want


def test_later_links_join_whole_components(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5), (7, 7)], "node bigint, label bigint")
    late = spark.createDataFrame([(6, 4), (4, 2)], "node bigint, hub bigint")
    assert dict(merged_components(labels, late).collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 7}


def test_one_document_of_each_group_stays(documents):
    kept = one_of_each_group(documents, 2, 80)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(set(ids)) == len(ids) and {0, 200, 201, 202, 203} <= set(ids) and 204 not in ids and None not in ids


def test_contaminated_words_match_a_search_for_every_window(spark, documents):
    items = [(1, " ".join(ROWS[0][1].split()[5:30])), (2, "one"), (2, "One!"), (3, None), (4, "nowhere to be found")]
    windows = {}
    for item, text in items:
        w = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    want = []
    for doc_id, text, _ in ROWS:
        w, hit, found = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        want.append((str(doc_id), len(w), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id int, text string")
    got = contaminated_documents(documents, table).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)
    assert clean_documents(documents, table).count() == sum(not hit for _, _, hit, _ in want)


def test_license_phrases_and_edited_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0 (the License); you may really not use this file except in compliance with the License"
    rows = [(1, "Released under the MIT License. under the mit license"), (2, notice), (3, "cc by"), (4, None), (None, "CC BY-NC 4.0")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (got[1].n_phrases, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 5, "mit")
    assert got[2].phrase_labels == "apache-2" and got[2].labels == "apache-2" and got[2].score > 0.6
    assert (got[3].n_phrases, got[3].first_word, got[3].labels, got[4].n_words) == (0, None, "", 0)
    assert got[None].phrase_labels == "cc-by-nc"


def odd_texts() -> list[str]:
    parts = [*"aAtheé ß\n\t\r\x85\xa0'sdlv1٣½汉字ä!?-", "<|endoftext|>", "the", "ing", "  "]
    return ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(3000)] + ["ab" * 5000, " " * 300, ""]


def test_bpe_equals_the_library_and_decodes_to_the_text(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.Codec(ranks)
    for text in odd_texts():
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert codec.decode(ids).decode() == text
    rows = spark.createDataFrame([(1, "a text", 5), (2, None, 6)], "doc_id bigint, text string, tokens int")
    encoded = byte_bpe.encode(rows, ranks)
    assert [bytes(r.decoded) for r in byte_bpe.decode(encoded, ranks).orderBy("doc_id").collect()] == [b"a text", b""]


@pytest.mark.parametrize("chunk", [3, 1 << 16])
def test_token_counts_equal_the_library(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.Counter(token_counts.read_tokenizer(path))
    for text in odd_texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_repeated_passages_go_from_the_later_document(spark):
    first, second = (" ".join(f"{x}{i}" for i in range(30)) for x in "pq")
    rows = [(1, f"a\n{first}\n\n{second}\nend"), (2, f"own\n{first}\n{second}\nrest"), (3, f"x\n{first}"), (4, None), (None, f"{first}\n{second}")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), 50).collect()}
    assert got == {1: rows[0][1], 2: "own\nrest", 3: rows[2][1], 4: None, None: ""}
    assert patience_blocks([1, 2, 3, 9, 4], [7, 1, 2, 3, 4]) == [(0, 1, 3), (4, 4, 1)]


def test_passage_of_lines_that_earlier_documents_have_singly(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(15)) for x in "abcd")
    rows = [(1, f"{a}\n{b}"), (2, f"{c}\n{d}"), (3, f"{a}\n{b}\n{c}\n{d}"), (4, f"own\n{a}\n{b}\n{c}\n{d}")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), 50).collect()}
    assert got == {**dict(rows[:3]), 4: "own"}


def test_moved_and_doubled_passages_go(spark):
    p, q = ("\n".join(" ".join(f"{x}{k}w{i}" for i in range(20)) for k in range(3)) for x in "pq")
    rows = [(1, f"{p}\nonce\n{q}"), (2, f"{q}\nown\n{p}"), (3, f"{p}\nmine\n{p}\n{q}\nonce")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), 50).collect()}
    assert got == {1: rows[0][1], 2: "own", 3: "mine\nonce"}


def expected_common(later: list[int], earlier: list[int], words: dict[int, int], least: int) -> list[bool]:
    """Lines inside any block that stands in both lists and has enough words."""
    found = [False] * len(later)
    for i in range(len(later)):
        for j in range(len(earlier)):
            n = 0
            while i + n < len(later) and j + n < len(earlier) and later[i + n] == earlier[j + n]:
                n += 1
            if sum(words[x] for x in later[i : i + n]) >= least:
                found[i : i + n] = [True] * n
    return found


def test_aligned_passages_match_a_search_for_every_block(monkeypatch):
    """Lists of lines with moved, doubled and overlapping passages; without the alignment nothing is found."""
    draw, any_found = random.Random(3), False
    cases = []
    for _ in range(400):
        passages = [[draw.randrange(12) for _ in range(draw.randint(1, 5))] for _ in range(4)]
        sides = [sum((draw.choice(passages) for _ in range(draw.randint(1, 6))), []) for _ in range(2)]
        words = {x: draw.randint(1, 9) for x in range(12)}
        cases.append((sides, words))
        arrays = [(np.arange(len(s)), np.array(s, np.int64) + 1, np.array([words[x] for x in s])) for s in sides]
        got = common_lines(*arrays, 12).tolist()
        assert got == expected_common(*sides, words, 12)
        any_found |= any(got)
    assert any_found
    monkeypatch.setattr(line_dedup, "patience_blocks", lambda left, right: [])
    assert not common_lines(*arrays, 12).any()


def test_quality_tells_held_out_insults_from_prose(spark):
    # Insults are made up to stand for toxic text, repeated marks for junk.
    kinds = [lambda: prose(40), lambda: [*prose(30), "idiot", "scum"], lambda: [w + "!!" for w in prose(40)]]
    rows = [(i, " ".join(kinds[i % 3]()), f"s{i % 4}", "en") for i in range(300)]
    documents = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 != 2), int(i % 3 == 1)) for i in range(200)], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.good for r in score_quality(documents, labels).collect()}
    assert len(got) == 301 and sum(got[i] == (i % 3 == 0) for i in range(200, 300)) >= 95
    assert score_quality(documents, labels.limit(0)).where("good").count() == 301


def test_language_model_beats_chance_and_counts_known_words(documents):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    got = score_texts(documents, F.col("doc_id") % 5 != 0, ranks).collect()
    assert len(got) == len(ROWS) and all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in got)
    seen = {w for d, t, _ in ROWS if d is not None and d % 5 for w in words(t, r"[^\x20\x09-\x0D]+")}
    known = {(d, 1 + sum(w in seen for w in words(t, r"[^\x20\x09-\x0D]+"))) for d, t, _ in ROWS}
    assert {(r.doc_id, r.n_known) for r in got} == known


def test_language_model_tells_frequent_words_in_order_from_shuffled_ones(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    line = "one two three four five six seven eight nine ten".split()
    rows = [(i, " ".join(line * 3)) for i in range(200)] + [(-1, " ".join(line * 3)), (-2, " ".join(random.sample(line * 3, 30)))]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") >= 0, ranks).collect()}
    assert score[-1] > score[-2] + 10


def test_language_model_learns_from_every_training_text(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = spark.range(7_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    tally = count_training(texts, ranks).cache()
    counts = {r.pair: r.n for r in tally.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    assert counts == {False: 21_000, True: 21_000}
    assert fit(texts, spark.sparkContext.broadcast((ranks, gather(tally, 2))))[2] == 21_000


def test_url_rules_and_model(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/")]
    urls = [(i, f"http://{'good' if i % 2 else 'bad'}{i}.example.org/{'en' if i % 2 else 'es'}/{i}?x") for i in range(60)]
    urls += [(100, "http://good1.example.net/en/5"), (101, "http://bad2.example.net/es/5"), (102, None), (103, "no scheme"), (104, "http://A.Org")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(urls, "page_id bigint, url string"), rules).collect()}
    assert all(got[i].verdict == ("allow" if i % 2 else "block") for i in range(60)) and got[0].rule == "example.org/es/"
    assert (got[100].verdict, got[101].verdict) == ("allow", "block")
    assert (got[102].host, got[103].path, got[104].host, got[104].rule) == ("", "", "a.org", None)


def test_url_model_reads_query_strings_and_digits(spark):
    urls = [(i, f"http://{'a' if i % 2 else 'b'}.org/{i}?{'article=77' if i % 2 else 'session=33'}") for i in range(200)]
    urls += [(900, "http://c.net/x?article=77"), (901, "http://c.net/x?session=33"), (902, "http://c.net/x?77"), (903, "http://c.net/x?33")]
    rules = [("allow", "a.org/"), ("block", "b.org/")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(urls, "page_id bigint, url string"), rules).collect()}
    assert got[900].score > got[901].score and got[902].score > got[903].score and got[900].path == got[901].path == "/x"


def test_fingerprints_and_pairs(documents):
    got = fingerprint_documents(documents).collect()
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    texts = [r[1] or "" for r in order]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:] + texts[:1])]
    assert sorted(r.edited for r in got) == sorted(edited)
    sets = {r.doc_id: frozenset(r.signatures) for r in got if r.signatures}
    one = {s: min(str(d) for d, t in sets.items() if t == s) for s in sets.values()}
    want = {frozenset((a, b)) for s, a in one.items() for t, b in one.items() if a < b and len(s & t) >= 0.5 * len(s | t)}
    rows = documents.sparkSession.createDataFrame([(str(d), sorted(s)) for d, s in sets.items()], "key string, signatures array<int>")
    assert {frozenset((r.left, r.right)) for r in similar_pairs(rows, 0.5).collect()} == want


def test_next_document_lies_beyond_gaps_between_ids(spark):
    ids = [-5_000, -1, 0, 1, 1_999, 2_000, 9_000_000, 9_000_001, (1 << 62)]
    rows = spark.createDataFrame([(i, f"text{i}") for i in ids], "doc_id bigint, text string").withColumn("signatures", signatures(F.col("text")))
    got = {r.doc_id: r for r in with_next(rows).collect()}
    assert {i: r.next_text for i, r in got.items()} == {i: f"text{n}" for i, n in zip(ids, ids[1:] + ids[:1])}
    assert all(got[i].next_signatures == got[n].signatures for i, n in zip(ids, ids[1:] + ids[:1]))
    assert [r.next_text for r in with_next(rows.where("doc_id = 0")).collect()] == ["text0"]


def test_fingerprints_hold_all_words_of_texts_without_common_words(spark):
    texts = ["home menu login cars boats", "home menu login trees birds fish rocks", "one two three four " + "of the " * 20_000 + "five"]
    chains = [["home menu login", "cars boats"], ["home menu login", "trees birds fish", "rocks"], ["one two three", "four", "five"]]
    rows = spark.createDataFrame(list(zip(texts, chains)), "text string, chains array<string>")
    assert rows.where(signatures(F.col("text")) == F.array_sort(F.transform("chains", lambda chain: F.hash(chain)))).count() == 3


def test_columns_named_as_the_operators_own_stay(spark):
    names = ["all_good", "_gone", "_text", "_row", "row", "doc", "site", "gone", "text_key", "_host"]
    rows = spark.createDataFrame([(1, "some words here", "a", "en"), (2, "other words there", "b", "en")], "doc_id bigint, text string, source string, lang string")
    rows = rows.withColumns({n: F.lit(i) for i, n in enumerate(names)})
    items = spark.createDataFrame([(1, "nowhere to be found")], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (score_quality(rows, labels), remove_repeated_passages(rows), clean_documents(rows, items), one_of_each_group(rows)):
        assert [tuple(r) for r in result.select(names).collect()] == [tuple(range(len(names)))] * 2


def test_items_without_id_and_of_several_lengths(spark):
    text = " ".join(f"w{i}" for i in range(30))
    passage = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    items = spark.createDataFrame([(7, passage(0, 18)), (7, passage(2, 5)), (7, passage(4, 7)), (None, passage(20, 24))], "item_id int, text string")
    found = contaminated_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), items, 10).first()
    assert (found.n_hit, found["items"]) == (22, ["7"])


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([], "item_id int, text string")
    for result in (near_duplicate_groups(empty), contaminated_documents(empty, items), scan_licenses(empty), remove_repeated_passages(empty), fingerprint_documents(empty)):
        assert result.count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string"), [("allow", "org/")]).count() == 0
