"""Each corpus operator against a plain version of itself, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import byte_pairs, fingerprints, mixing, near_copies, parsing, preferences, quality, suffixes, token_files, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, block string, place string, copies string"


def _texts() -> list[str | None]:
    """Invented texts: random words, copies, near copies, shared passages, and odd ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß水", k=draw.randint(1, 7))) for _ in range(300)]
    base = [" ".join(draw.choices(words, k=draw.randint(5, 200))) for _ in range(40)]
    near = [t.replace(t.split()[0], "other", 1) for t in base[:10]]
    passage = " ".join(draw.choices(words, k=60))
    shared = [f"{a} {passage}\n{b}" for a, b in zip(base[10:20], base[20:30], strict=True)]
    odd = [None, "", " \t\n", "a", "a b", "ab " * 400, "x" * 3000, "a\x1cb\xa0c　d  e\r\n\n", "I'll <|endoftext|> 12345 !!", "Σ ΑΣ ÉÉ é"]
    return base + base[:5] + near + shared + odd + odd


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with scattered ids; further columns have names that operators use themselves."""
    rows = [(3 * i * (-1) ** i, t, ["en", None, "xx"][i % 3], [None, "b", "a", "b"][i % 4], "x", None, "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


def _by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_repeated_substrings_match_brute_force(docs, rows):
    found, seen = _by_id(suffixes.remove_repeated_substrings(docs)), {}
    for key, text in rows:
        data = text.encode()
        marked = bytearray(len(data))
        spans = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, span in enumerate(spans):
            if seen.get(span, key) < key:
                marked[i : i + 50] = b"\1" * 50
        for span in spans:
            seen.setdefault(span, key)
        assert found[key].kept == bytes(b for b, m in zip(data, marked, strict=True) if not m)
        assert len(found[key].removed) == len(re.findall(b"\1+", bytes(marked)))
        assert found[key].block == "x"


def test_removed_substrings_can_keep_characters_whole(docs):
    for row in suffixes.remove_repeated_substrings(docs, whole_characters=True).collect():
        row.kept.decode()


def test_repeated_words_match_brute_force(docs, rows):
    found, seen = _by_id(parsing.remove_repeated_words(docs)), set()
    for key, text in rows:
        words = WORD.findall(text)
        marked = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                marked[i : i + 20] = [True] * 20
            seen.add(window)
        assert found[key].n_words == len(words)
        assert found[key].kept == " ".join(w for w, m in zip(words, marked, strict=True) if not m)


def test_near_copies_match_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(near_copies, "PART", 4)
    found = _by_id(near_copies.near_copy_groups(docs))
    sets = {}
    for key, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), group[k]) for k in sets}


def test_byte_pairs_match_the_library_and_decode(docs, rows):
    lines = byte_pairs.rank_lines()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(lines), special_tokens={})
    found = _by_id(byte_pairs.decode_ids(byte_pairs.encode_texts(docs, lines), lines))
    for key, text in rows:
        assert found[key].ids == library.encode_ordinary(text)
        assert found[key].decoded == text.encode()


def test_long_words_match_the_library():
    # Invented words; neighbours of equal rank and merges that undo others' pairs among them.
    ranks, draw = byte_pairs.read_ranks(byte_pairs.rank_lines()), random.Random(8)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for letters, size in (("a", 777), ("ab", 3000), ("etaoinshr", 5000), ("é水a", 900), ("abcdefghijklmnopqrstuvwxyz", 100_000)):
        word = "".join(draw.choices(letters, k=size))
        assert byte_pairs.fold_merges(word.encode(), ranks) == library.encode_ordinary(word)


def test_token_files_read_back(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        files = token_files.write_token_files(docs, str(tmp_path), file.read())
    found, start = {r.key: r for r in token_files.read_token_files(files, str(tmp_path)).collect()}, 0
    for key, text in rows:
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert found[key].start == start
        assert [int.from_bytes(found[key].ids[i : i + 4], "little") for i in range(0, 4 * len(ids), 4)] == ids
        start += len(ids)


def test_fingerprints_of_neighbours(docs, rows):
    found = _by_id(fingerprints.neighbour_fingerprints(docs))
    for i, (key, text) in enumerate(rows):
        following = rows[i - 1][1]
        assert found[key].n_chars == len(text)
        assert found[key].same_start == len(os.path.commonprefix([text, following]))
    texts = {}
    for key, text in rows:
        assert texts.setdefault(text, found[key].fingerprint) == found[key].fingerprint
    assert len(set(texts.values())) == len(texts)
    long = [found[k].near_edited for k, t in rows if len(t) > 400 and len(set(t)) > 3]
    assert 0.3 < sum(long) / len(long) < 0.8


def test_common_extensions():
    one, other = fingerprints.PrefixHashes("so it begins here"), fingerprints.PrefixHashes("and it begins there")
    assert one.common_extension(2, other, 3) == len(" it begins ")
    assert one.common_extension(17, other, 0) == 0


def test_patterned_texts_have_hashes_of_their_own():
    # The Thue-Morse sequence and its opposite: two texts that differ in every letter.
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    first, second = fingerprints.PrefixHashes(one), fingerprints.PrefixHashes(one.translate(str.maketrans("ab", "ba")))
    assert fingerprints.fingerprint(first)[:16] != fingerprints.fingerprint(second)[:16]
    assert first.common_extension(0, second, 0) == 0


def test_spans_have_one_hash_wherever_they_stand():
    text = "an odd text, an odd text; é水 " * 40
    hashes = fingerprints.PrefixHashes(text)
    for length in (1, 7, 16):
        known = {}
        for i, value in enumerate(hashes.spans(length).tolist()):
            assert known.setdefault(text[i : i + length], value) == value
            assert hashes.span(i, length) == fingerprints.PrefixHashes(text[i : i + length]).span(0, length)
        assert len(set(known.values())) == len(known)


def test_mix_reaches_its_targets(docs, rows):
    found = mixing.mix_sources(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.size == len(WORD.findall(r.text or "")) and r.taken == r.size * r.copies <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source in sizes:
        assert target[source] <= 3 * sizes[source]
        assert abs(taken[source] - target[source]) <= max(r.size for r in found if r.source == source)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_sources_without_words_are_mixed(spark):
    rows = [(1, "a b c", "full"), (2, None, "null"), (3, " ", "blank"), (4, "d", "full")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.taken for r in mixing.mix_sources(table).collect()} == {1: 3, 2: 0, 3: 0, 4: 1}
    assert {r.doc_id for r in mixing.mixed_documents(table).collect()} == {1, 4}


def test_quality_counts_match_brute_force(docs, rows):
    found = _by_id(quality.quality_verdicts(docs))
    for key, text in rows:
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_texts_without_common_words(spark):
    # Invented texts: "en" ones use common words, the last of them only fragments; in "de" common words are rare.
    draw = random.Random(4)
    parts = ["".join(draw.choices("adeinorst", k=draw.randint(4, 7))) for _ in range(400)]
    clean = [" ".join(draw.choices(parts, k=80) + draw.choices(quality.COMMON_WORDS["en"], k=20)) for _ in range(60)]
    rare = [" ".join(draw.choices(parts, k=100) + ["der"] * (i % 9 == 0)) for i in range(60)]
    rows = [*[(t, "en") for t in clean], *[(t, "de") for t in rare], (" ".join(draw.choices(parts, k=100)), "en")]
    found = _by_id(quality.quality_verdicts(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")))
    assert [i for i, r in found.items() if not r.kept] == [len(rows) - 1]
    assert not found[len(rows) - 1].base_failed


def test_quality_keeps_clean_labelled_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.quality_verdicts(docs).join(labels, "doc_id").where("not base_failed and n_words >= 50")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] >= 0.99
    assert kept[0] <= 0.1


def test_preferences_share_their_first_turns(spark):
    # Invented conversations; the last pair is equal.
    turns = "array<struct<role:string,text:string>>"
    ask, answer, other = ("user", "Why?"), ("assistant", "So."), ("assistant", None)
    pairs = [(1, [ask, answer, ask], [ask, other]), (2, None, [ask]), (3, [ask], [ask])]
    found = preferences.format_preferences(spark.createDataFrame(pairs, f"id int, chosen {turns}, rejected {turns}")).orderBy("id").collect()
    assert [r.shared_turns for r in found] == [1, 0, 1]
    assert found[0].prompt == "<|user|>\nWhy?\n"
    assert [tuple(t) for t in found[0].chosen] == [("<|assistant|>\nSo.\n", True), ("<|user|>\nWhy?\n", False)]
    assert [tuple(t) for t in found[0].rejected] == [("<|assistant|>\n\n", True)]
    assert found[2].chosen == found[2].rejected == []


def test_toxicity_finds_held_out_insults(spark):
    # Invented texts; the word that marks the toxic ones is invented, too.
    draw = random.Random(3)
    words = ["".join(draw.choices("adeinorst", k=draw.randint(2, 6))) for _ in range(400)]
    rows = [(i, " ".join(draw.choices(words, k=60) + ["zugglump" + draw.choice(["", "s", "ed"])] * (i % 4 == 0) * 3), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (-1, None, 0), (-2, "", 1)], "doc_id long, text string, toxic int")
    scores = _by_id(toxicity.toxicity_scores(table.drop("toxic"), table.where("doc_id < 400").drop("text")))
    held_out = [(scores[i].score >= toxicity.THRESHOLD) == bool(label) for i, _, label in rows[400:]]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert scores[-1].score == scores[-2].score < toxicity.THRESHOLD


def test_toxicity_draws_from_the_larger_class(spark):
    labels = spark.range(6000).select("id", (F.col("id") % 20 == 0).cast("long").alias("toxic"))
    found = {r.toxic: (r.n, r.weight) for r in toxicity._learned_from(labels, 2000).groupBy("toxic").agg(F.count("*").alias("n"), F.max("weight").alias("weight")).collect()}
    assert found[1] == (300, 1.0)
    assert 900 < found[0][0] < 1100 and found[0][1] == 5.7


def test_toxicity_learns_rare_insults_from_many_texts(spark):
    # Invented texts: long ones that say nothing, and an invented insult in 15 of them.
    draw = random.Random(6)
    plain = " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=7)) for _ in range(6000))
    many = spark.range(1400).select(F.col("id").alias("doc_id"), F.lit(plain).alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    short = [(2000 + i, "a zugglump again" if i < 15 else "a bread again", int(i < 15)) for i in range(30)]
    asked = [(-1, "no zugglump here", None), (-2, "no bread here", None)]
    table = many.union(spark.createDataFrame(short + asked, many.schema))
    scores = _by_id(toxicity.toxicity_scores(table.drop("toxic"), table.drop("text")).where("doc_id < 0"))
    assert scores[-1].score > scores[-2].score + 0.1


def test_toxicity_models_can_be_read_in_parts(spark, monkeypatch):
    # Invented texts; the last two rows are equal.
    rows = [(i, f"word{'abcde'[i % 5]} " + ("zugglump vexnard" if i % 3 else "bread and tea"), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, toxic int")
    read = lambda: sorted((r.doc_id, r.score) for r in toxicity.toxicity_scores(table.drop("toxic"), table.drop("text")).collect())
    whole = read()
    monkeypatch.setattr(toxicity, "MOST_SENT", 2)
    parts = read()
    assert [k for k, _ in parts] == [k for k, _ in whole]
    assert [s for _, s in parts] == pytest.approx([s for _, s in whole])
    assert len({round(s, 3) for _, s in whole}) > 1


def test_empty_tables(spark, docs, tmp_path):
    none, lines = docs.limit(0), byte_pairs.rank_lines()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        files = token_files.write_token_files(none, str(tmp_path), file.read())
    for made in (
        suffixes.remove_repeated_substrings(none),
        parsing.remove_repeated_words(none),
        near_copies.near_copy_groups(none),
        byte_pairs.encode_texts(none, lines),
        token_files.read_token_files(files, str(tmp_path)),
        fingerprints.neighbour_fingerprints(none),
        mixing.mix_sources(none),
        quality.quality_verdicts(none),
        toxicity.toxicity_scores(none, none.select("doc_id", F.lit(1).alias("toxic"))),
    ):
        assert made.count() == 0
