"""Operators over whole documents, against plain versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rostrum.llm import exact_dedup, language, mixing, packing, pii, quality, simhash, toxicity
from tests.llm.conftest import sentence


def test_packing_holds_every_token_once(odd_documents, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = packing.vocabulary()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(odd_documents, ranks).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in odd_documents.select("doc_id", "text").distinct().collect():
        copies = 2 if doc_id == 204 else 1
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        covered = Counter()
        for row in pieces[doc_id]:
            part = np.array(ids[row.start : row.start + row.length], "<u4").tobytes()
            assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(part), len(ids))
            covered.update(range(row.start, row.start + row.length))
        assert covered == dict.fromkeys(range(len(ids)), copies)
    unfilled = 0
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        unfilled += at != rows[0].context_size
    assert unfilled <= odd_documents.rdd.getNumPartitions()
    assert packing.pack_documents(no_documents, ranks).count() == 0


@pytest.mark.parametrize("step", [1, 3, 1 << 20])
def test_long_texts_are_encoded_in_parts_without_a_seam(step):
    encoder = packing.text_encoder(packing.vocabulary())
    special = ["don't  stop's <|endoftext|> é é", "a  <|endoftext|><|endoftext|>  b", "a <|endoftext|> b"]
    for text in ["a  b", "a \n b  \n\n c", "  x ", *special, "\t a\u0085 b", sentence(3)]:
        whole = encoder.full.encode(text, allowed_special="all")
        assert b"".join(encoder.chunks(text, step)) == np.array(whole, "<u4").tobytes()
        assert whole.count(50256) == text.count("<|endoftext|>")


def test_exact_duplicates(odd_documents, no_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for largest, pick in ((True, max), (False, min)):
        expected = Counter()
        for doc_id, text in rows:
            group = groups[text or ""]
            keep = pick((i for i in group if i is not None), default=None)
            digest = hashlib.sha256((text or "").encode()).hexdigest()
            expected[(doc_id, keep, len(group), doc_id == keep, digest)] += 1
        found = exact_dedup.exact_duplicates(odd_documents, largest=largest)
        assert Counter(map(tuple, found.collect())) == expected
        kept = exact_dedup.distinct_documents(odd_documents, largest=largest)
        assert kept.schema == odd_documents.schema
        owners = Counter(pick(i for i in g if i is not None) for g in groups.values())
        assert Counter(r.doc_id for r in kept.collect()) == owners
    assert exact_dedup.exact_duplicates(no_documents).count() == exact_dedup.distinct_documents(no_documents).count() == 0


def test_trie_hands_out_every_text_once():
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abc" * 1000, b"abc" * 999 + b"x"]
    trie = exact_dedup.Trie(largest=True)
    for i, text in enumerate(texts * 3):
        trie.insert(text, i)
    early = list(trie.spill(keep=600))
    found = Counter(t for t, _ in [*early, *trie.spill()])
    assert found == Counter(texts) and trie.size == 0


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, odd_documents, no_documents):
    # Changing one word of a long text moves a few bits only.
    words = [f"w{i}" for i in np.random.default_rng(8).integers(0, 100_000, 3000)]
    near = [(1000 + i, " ".join([*words[: i * 90], f"new{i}", *words[i * 90 + 1 :]])) for i in range(30)]
    docs = odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    rows = [(i, _fingerprint(t)) for i, t in docs.collect()]
    component = {f: min((i for i, g in rows if g == f and i is not None), default=None) for _, f in rows}
    changed = True
    while changed:
        changed = False
        for a in component:
            low = min(component[b] for b in component if (a ^ b).bit_count() <= 3)
            changed |= low != component[a]
            component[a] = low
    assert len(set(component.values())) < len(component)
    found = simhash.near_duplicates(docs)
    assert Counter(map(tuple, found.collect())) == Counter((i, f"{f:016x}", component[f]) for i, f in rows)
    kept = simhash.one_per_group(docs)
    assert {r.doc_id for r in kept.collect()} == {None, *component.values()}
    assert simhash.near_duplicates(no_documents).count() == 0


def test_large_groups_of_near_fingerprints_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(4)
    base = [int(x) for x in rng.integers(0, 1 << 62, 5)]
    prints = {b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (60, 2))}
    rows = list(enumerate(sorted(prints)))
    table = spark.createDataFrame(rows, "node long, fingerprint long")
    links = {tuple(r) for r in simhash.near_links(table).collect()}

    def components(pairs):
        root = {i: i for i, _ in rows}
        for _ in rows:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    every = [(i, j) for i, f in rows for j, g in rows if i < j and (f ^ g).bit_count() <= 3]
    assert components(links) == components(every)


def test_source_mix(odd_documents, no_documents):
    plan = mixing.mix_plan(odd_documents).toPandas()
    assert len(plan) == odd_documents.count()
    texts = odd_documents.select("source", "text").collect()
    sizes = Counter()
    for source, text in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        share = left / sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else share * weight[s] for s in names}
        above = {s for s in names if target[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    plan["source"] = plan["source"].where(plan["source"].notna(), None)
    for source in names:
        mine = plan[plan.source == source] if source is not None else plan[plan.source.isna()]
        assert (mine.source_size == sizes[source]).all()
        assert np.allclose(mine.target, target[source])
        # The repeated row at a budget's end shares it, rounded down.
        assert abs(mine.taken.sum() - target[source]) <= 2
    assert (plan.taken <= 2 * plan["size"]).all()
    again = mixing.mix_plan(odd_documents.repartition(3)).toPandas()
    columns = ["doc_id", "size", "taken"]
    assert Counter(map(tuple, plan[columns].fillna(-1).values)) == Counter(map(tuple, again[columns].fillna(-1).values))
    mixed = mixing.mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    expected = Counter()
    for doc_id, size, taken in plan[columns].fillna(-1).values:
        expected[doc_id] += int(-(-taken // size)) if taken else 0
    assert Counter(-1 if r.doc_id is None else r.doc_id for r in mixed.collect()) == +expected
    assert mixing.mix_plan(no_documents).count() == mixing.mix_documents(no_documents).count() == 0


def test_languages(spark, odd_documents, no_documents):
    texts = {"en": "the house and the river with them", "de": "der schöne Fluss und das große Haus", "fr": "la rivière et les maisons où il était"}
    rows = [(i, " ".join(t.split()[i % 3 :]), lang) for i in range(20) for lang, t in texts.items()]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert profiles.names == ["de", "en", "fr"]
    names, scores = profiles.predict(["the river and the house", "das Haus und der Fluss", "où était la maison", None, "", "12 ||", "x" * 3_000_000])
    assert names[:6] == ["en", "de", "fr", "und", "und", "und"] and names[6] != "und"
    assert (scores >= 0).all() and (scores <= 1).all()
    found = language.identify(odd_documents, profiles)
    assert found.count() == odd_documents.count()
    kept = language.keep_identified(odd_documents, profiles)
    assert kept.schema == odd_documents.schema
    gone = {r.doc_id for r in odd_documents.select("doc_id").subtract(kept.select("doc_id")).collect()}
    assert gone == {200, 201, 202, 205}
    empty = language.learn_profiles(no_documents)
    assert {r.lang_pred for r in language.identify(odd_documents, empty).collect()} == {"und"}


def test_documents_with_letters_stay_when_none_names_a_language(odd_documents):
    unnamed = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unnamed, language.learn_profiles(unnamed))
    gone = {r.doc_id for r in unnamed.select("doc_id").subtract(kept.select("doc_id")).collect()}
    assert gone == {200, 201, 202, 205}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fourth is junk, every fifth insults in one of two invented words."""
    docs, labels = [], []
    for i in range(600):
        text = sentence(i, 80)
        if i % 4 == 0:
            text = " ".join(w + "$$$ |" for w in text.split())
        if i % 5 == 0:
            text += f" you zorgling{i % 7}" if i % 2 else " you blarnak"
        docs.append((i, text))
        labels.append((i, int(i % 4 > 0), int(i % 5 == 0)))
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([*labels, (None, 1, 1), (7000, None, None)], "doc_id long, quality int, toxic int"),
    )


def test_quality_and_toxicity_of_unseen_documents(labelled, odd_documents, no_documents):
    docs, labels = labelled
    wanted = {r.doc_id: r for r in labels.collect()}
    jobs = [
        (quality.train_quality(docs, labels), quality.score_quality, "quality", 3, 1),
        (toxicity.train_toxicity(docs, labels), toxicity.score_toxicity, "toxic", 5, 0),
    ]
    for model, score, label, folds, held_out in jobs:
        rows = [r for r in score(docs, model).collect() if zlib.crc32(str(r.doc_id).encode()) % folds == held_out]
        right = [r.predicted == wanted[r.doc_id][label] for r in rows]
        assert len(rows) > 80 and sum(right) / len(rows) > 0.95
        odd = score(odd_documents, model).collect()
        assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
        assert score(no_documents, model).count() == 0


def test_training_without_labels(labelled, odd_documents):
    docs, labels = labelled
    none = labels.limit(0)
    assert toxicity.score_toxicity(odd_documents, toxicity.train_toxicity(docs, none)).count() == odd_documents.count()
    assert quality.score_quality(odd_documents, quality.train_quality(docs, none)).count() == odd_documents.count()


# Invented addresses and numbers.
PERSONAL = [
    "write to a.b@c.example.org. or x@y or @z.com, a@b.c@d.e",
    "hosts 10.0.0.1, 1.2.3.4.5.6.7.8, 999.1.1.1 and 010.0.0.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 49927398716",
    "call +1 (559) 555-3817 or +12 or +1.2.3.4.5.6.7.8.9.0",
    "",
    "9" * 5000 + "@" * 50 + "a" * 5000,
]


def _plain_spans(text: str) -> list:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), k, m.end()) for k, (p, ok) in checks.items() for m in re.finditer(p, text) if ok(m)]
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[1])))


@pytest.mark.parametrize("text", PERSONAL)
def test_exact_patterns(text):
    assert pii.pattern_spans(text) == _plain_spans(text)


def test_personal_data_in_other_forms(spark, odd_documents, no_documents):
    # Invented people at example domains.
    rows = [(i, f"so x{i}.y@mail{i % 9}.example.com said, or +1 ({200 + i}) 555-{1000 + i * 7}, of 10.0.{i}.9") for i in range(150)]
    field = pii.train_field(spark.createDataFrame(rows, "doc_id long, text string"))
    find = lambda text: [(kind, text[a:b]) for a, kind, b in pii.find_personal_data(text, field)[1]]
    assert find("call (559) 555-3817 now") == [("phone", "(559) 555-3817")]
    assert find("ask jane.doe at mail3 dot example dot com") == [("email", "jane.doe at mail3 dot example dot com")]
    for spelt in ("JANE AT EXAMPLE DOT COM", "jane [At] example [Dot] com", "Jane aT example dOT com"):
        assert find(f"ask {spelt}") == [("email", spelt)]
    assert find("on 2021-03-04 12:00, 20 000 000 people") == []
    assert find("10.0.0.1 415-555-2671") == [("ip", "10.0.0.1"), ("phone", "415-555-2671")]
    assert find("4111 1111 1111 1111 (415) 555-2671") == [("card", "4111 1111 1111 1111"), ("phone", "(415) 555-2671")]
    found = pii.personal_data(odd_documents, field)
    assert found.count() == odd_documents.count() and pii.personal_data(no_documents, field).count() == 0
