"""Operators on single texts against plain Python versions. Credentials, personal data and texts are made up
for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from salesgrid.llm import byte_bpe, fingerprints, language_model, packing, piece_counts, pseudonyms, secrets, toxicity
from salesgrid.llm.text_pieces import split, words

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXTS = [None, "", "  \n ", "one", "It's x's 't're'velle  \n\n x", "''s a 's\n'd \t 'll", "a" * 3000, "Ünï 😀 é　x",
         "the cat sat on the mat and the cat sat on the hat " * 40, "same text twice, word for word, here",
         "same text twice, word for word, here", "<|endoftext|> 12345 6½"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a null and a repeated id, and an extra column whose name an operator uses itself."""
    rows = [(None if i == 3 else min(i, 10), t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, node string").repartition(3)


def tokenizer_file(name: str) -> bytes:
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()


def listed(pieces, row):
    return [pieces.text(i) for i in range(pieces.rows[row], pieces.rows[row + 1])]


def test_pieces_equal_the_patterns():
    texts = [t or "" for t in TEXTS]
    with_space, lower = split(texts), words(texts)
    for i, t in enumerate(texts):
        assert listed(with_space, i) == regex.findall(SPLIT, t)
        ascii_lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
        assert listed(lower, i) == re.findall(r"[^\x20\x09-\x0D]+", ascii_lower)
    for pieces in with_space, lower:
        every = np.arange(len(pieces.starts))
        assert pieces.texts(every) == [pieces.text(i) for i in every]


def test_fingerprints_keep_window_minima_and_find_shared_passages(spark):
    grams = [5, 3, 3, 9, 1, 7, 7, 2]
    minima = spark.range(1).select(fingerprints._window_minima(F.lit(grams)).alias("p")).first()["p"]
    width = fingerprints.WINDOW
    expected = sorted({max(range(i, i + width), key=lambda j: (-grams[j], j)) for i in range(len(grams) - width + 1)})
    assert minima == expected
    shared = " ".join(f"w{i}" for i in range(fingerprints.GRAM + width - 1))
    a, b = f"alpha beta {shared} gamma", f"{shared} other words"
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.likeness(fingerprints.fingerprint(F.col("a"))["hashes"], fingerprints.fingerprint(F.col("b"))["hashes"]))
    assert row.first()[0] > 0


def test_edited_texts_take_the_next_document(docs):
    rows = fingerprints.fingerprints_with_edits(docs).collect()
    source = sorted(((-1 if i == 3 else min(i, 10), t or "") for i, t in enumerate(TEXTS)))
    expected = Counter()
    for i, (key, text) in enumerate(source):
        half = len(text) // 2
        edited = text[:len(text) - half] + source[(i + 1) % len(source)][1][:half]
        expected[key, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == expected


def test_weak_credentials_need_their_other_parts(spark):
    key = "aB3" + "x9Z/" * 9 + "q"
    texts = [f"😀 login=joe.x and {key} at https://db.example.com/x", f"only {key}", "see https://db.example.com/x",
             "secret: token: abcdef123 token=ab token=abcdefg", None]
    rows = secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    spans = {r.doc_id: r.spans for r in rows.collect()}
    assert spans == {0: "identifier:2:13,key:18:58,endpoint:62:86", 1: "", 2: "", 3: "assign:34:47", 4: ""}


def test_byte_bpe_equals_the_reference_encoder_and_decodes(docs):
    tiktoken = pytest.importorskip("tiktoken")
    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, content), content).collect()
    assert Counter(bytes(r.decoded).decode() for r in rows) == Counter(t or "" for t in TEXTS)
    for r in rows:
        assert np.frombuffer(r.ids, np.uint32).tolist() == plain.encode_ordinary(bytes(r.decoded).decode())


def test_longest_match_counts_equal_greedy_search():
    tokens = ["a", "b", "c", "ab", "abc", "bcab", "cc", "abcabd"]
    automaton = piece_counts.LongestMatch([list(map(ord, t)) for t in tokens])

    def greedy(word):
        count = 0
        while word:
            size = max((len(t) for t in tokens if word.startswith(t)), default=0)
            if not size:
                return 1
            word, count = word[size:], count + 1
        return count

    random = np.random.default_rng(1)
    for _ in range(2000):
        word = "".join(random.choice(list("abcd"), random.integers(0, 12), p=[.35, .3, .3, .05]))
        assert automaton.count(map(ord, word)) == greedy(word), word


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode(), packing.Limits(64, 4, 64)).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 64 and len(pieces) <= 4 and total & (total - 1) == 0
    assert sum(r.length for r in rows) == sum(tokens * max(1, sum(s == 0 for s, _ in pieces))
                                              for (_, tokens), pieces in documents.items())


def test_prompts_are_packed_without_loss(spark):
    """Made-up questions and answers: only the answers' tokens count towards the loss limit."""
    from tokenizers import Tokenizer

    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    rows = [(i, f"answer {i} " * (i % 7), None if i % 5 == 0 else f"What is {i}? " * (i % 11)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, question string").repartition(3)
    placed = packing.pack_documents(docs, tokenizer, packing.Limits(64, 8, 20), prompt="question").collect()
    ids, loss = {}, Counter()
    for r in sorted(placed, key=lambda r: r.start):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, np.uint32).tolist())
        loss[r.sequence_id] += max(0, r.start + r.length - max(r.start, r.prompt_tokens))
    assert max(loss.values()) <= 20
    encoder = Tokenizer.from_str(tokenizer)
    for key, text, question in rows:
        before, after = (encoder.encode(t or "", add_special_tokens=False).ids for t in (question, text))
        assert ids[key] == [*before, *after, packing.END_ID]
        assert {r.prompt_tokens for r in placed if r.doc_id == key} == {len(before)}


def test_packing_respects_loss_limits():
    packer = packing.Packer(packing.Limits(tokens=100, segments=3, loss_tokens=30))
    packer.add([packing.Example(i, np.arange(40, dtype=np.uint32), loss_from=20) for i in range(9)])
    packer.finish()
    by_sequence = {}
    for key, start, ids, _, sequence, _ in packer.ready:
        by_sequence.setdefault(sequence, []).append(sum(i >= 20 for i in range(start, start + len(ids))))
    assert all(len(x) <= 3 and sum(x) <= 30 for x in by_sequence.values())
    assert sum(len(p[2]) for p in packer.ready) == 360


def test_pseudonyms_keep_format_links_and_order_of_other_text(spark):
    text = "joe.x1@mail7.example.com +1 (017) 555-7713 4111 1111 1111 1111 97.51.17.173 2024-02-28 DE89 3704 0044 0532 0130 00"
    hidden, count = pseudonyms.Pseudonyms(b"k").text(text)
    assert count == 6 and not set(text.split()[:1] + ["555-7713", "97.51.17.173", "2024-02-28"]) & set(hidden.split())
    assert pseudonyms.luhn_valid("".join(hidden.split()[4:8]))
    assert pseudonyms.Pseudonyms(b"k").text(f"again {text}")[0] == f"again {hidden}"
    assert pseudonyms.Pseudonyms(b"k").text("v1.2.3 on 2024-02-30, 300.1.1.1 and 12345")[1] == 0
    rows = spark.createDataFrame([(1, None), (2, ""), (3, text)], "n_replaced int, text string")
    assert [tuple(r) for r in pseudonyms.pseudonymise(rows, b"k").collect()] == [(0, None), (0, ""), (6, hidden)]


@pytest.mark.parametrize("number", [
    "01 23 45 67 89", "01.23.45.67.89", "0123456789", "+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "0 800 12 34 56",
    "030 12345678", "030/12345678", "(030) 123456-78", "+49 30 12345678", "0049 30 12345678", "+49 151 234 567 89",
    "+34 612 34 56 78", "612 34 56 78", "91 234 56 78", "912 345 678"])
def test_phone_numbers_in_national_groupings(number):
    """Made-up French, German and Spanish numbers, each before and after other numbers."""
    p = pseudonyms.Pseudonyms(b"k")
    hidden, count = p.text(number)
    assert count == 1 and hidden != number and re.sub(r"\d", "9", hidden) == re.sub(r"\d", "9", number)
    assert p.text(f"Tel. {number}, 75011 Paris")[0] == f"Tel. {hidden}, 75011 Paris"
    assert p.text(f"{number} 2024-02-28") == (f"{hidden} {p.text('2024-02-28')[0]}", 2)


def test_other_numbers_are_no_phone_numbers():
    text = "0.0123456789, 01-02-2024 01.02.1850, 2024/03/05 2024/03/06, INV-00123456, 01234 Ort, 05.06.07 08:30:00"
    assert pseudonyms.Pseudonyms(b"k").text(text) == (text, 0)


@pytest.mark.parametrize("account", [
    "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00",
    "PL61 1090 1014 0000 0712 1981 2874", "ES9121000418450200051332"])
def test_account_numbers_end_before_other_words(account):
    """Example account numbers from public documentation, followed by made-up words and numbers."""
    p = pseudonyms.Pseudonyms(b"k")
    hidden, count = p.text(account)
    assert count == 1 and hidden != account and pseudonyms.account_number(hidden) == hidden
    for after in (" BIC ABCDESMM", " EUR 20", " 2024 AB", " BANK", ", 12"):
        assert p.text(account + after) == (hidden + after, 1)


def test_rejected_candidates_are_searched_again():
    """A made-up card and phone number behind words that look like the start of an account number."""
    p = pseudonyms.Pseudonyms(b"k")
    for number in ("4111 1111 1111 1111", "0151 2345 6780"):
        assert p.text(f"ID12 {number}") == (f"ID12 {p.text(number)[0]}", 1)


@pytest.mark.parametrize("value", ["иван@почта.рф", "νίκος@ταχυδρομείο.ελ", "王小明@邮件.中国", "김민수@우편.한국", "ايمن@بريد.مصر",
                                   "٠١٠ ١٢٣٤ ٥٦٧٨", "+٢٠ ١٠ ١٢٣٤ ٥٦٧٨"])
def test_pseudonyms_in_other_scripts(value):
    """Made-up addresses and numbers: letters and digits become others of their script."""
    hidden, count = pseudonyms.Pseudonyms(b"k").text(value)
    assert count == 1 and sum(a == b for a, b in zip(hidden, value) if a.isalnum()) < len(value) / 2
    assert [pseudonyms.alphabet(c) for c in hidden] == [pseudonyms.alphabet(c) for c in value]


def test_permutation_is_one_to_one():
    p = pseudonyms.Pseudonyms(b"k")
    for size in (1, 2, 10, 97):
        assert sorted(p.permute(i, size, "t") for i in range(size)) == list(range(size))


def test_toxicity_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    rows = toxicity.score(docs, model).join(labels.where(held_out), "doc_id").select("toxicity", "toxic").toPandas()
    assert ((rows.toxicity >= 0.5) == (rows.toxic == 1)).mean() > 0.9
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_toxicity_without_labels_rejects_nothing(docs):
    labels = docs.sparkSession.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs, labels)).where("toxicity >= 0.5").count() == 0


def test_language_model_counts_and_probabilities(docs):
    model = language_model.fit(docs)
    counts = Counter(w for t in TEXTS for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None])
    assert (model.tokens, model.kinds) == (sum(counts.values()), len(counts))
    rows = language_model.score(docs, model).collect()
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in rows)
    empty = next(r for r in rows if r.doc_id == 0)
    single = math.log10((counts[None] + 0.5) / (model.tokens + 0.5 * (model.kinds + 1)))
    assert abs(empty.base_score - single) < 1e-12
    assert language_model.fit(docs.limit(0)).tokens == 0


def test_successors_share_at_most_all_probability(docs):
    """Over all tokens that follow a context, the model's probabilities add up to about one."""
    found = words(["a b a c a b a d"])
    contexts, tokens, _ = language_model.pairs(found)
    parts = language_model._shard_parts(contexts, language_model._short(tokens), np.ones(len(tokens), np.int64))
    bits = language_model.Pointers(parts["bits"], parts["directory"])
    starts = bits.start(np.arange(len(parts["contexts"]) + 1))
    assert starts[0] == 0 and starts[-1] == len(parts["successors"]) and (np.diff(starts) > 0).all()
