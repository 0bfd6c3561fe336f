"""Corpus operators against brute force, exact round trips and held-out labels.

All rows are made up for the tests; the secrets among them open nothing.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cepdim.llm import (
    licenses,
    mixing,
    near_texts,
    near_vectors,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    secrets,
    shards,
)

DOCS = "doc_id long, text string, lang string, source string, extra string"
WORDS = "alpha beta gamma delta river stone cloud table window garden paper light".split()


def prose(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return [chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(n)]


def docs(spark, *texts, source="a"):
    rows = [(i, t, "en", source, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "one", "é ß 漢字   😀", "same words " * 2000]


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 8))
    near = base[:12] + rng.standard_normal((12, 8)) * 0.05
    crowd = base[0] + rng.standard_normal((60, 8)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.vstack((base, near, crowd, base[:3])))]
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect()}
    assert len(got) == len(rows)
    good = [r for r in rows if r[0] < 1000]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    least = np.arange(len(good))
    for _ in good:
        least = np.where(linked, least, len(good)).min(1)
    for i, r in enumerate(good):
        assert got[r[0]] == (linked[i].sum() - 1, least[i], least[i] == i)
    assert all(got[r[0]] == (0, r[0], True) for r in rows if r[0] >= 1000)
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_vectors_around_a_centre_all_link_to_it(spark):
    rng = np.random.default_rng(3)
    centre = np.eye(64)[0]
    around = rng.standard_normal((10_000, 64)) * [0, *[1] * 63]
    around *= np.tan(np.arccos(0.983)) / np.linalg.norm(around, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.vstack((centre, centre + around)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_vectors(df.repartition(8)).collect()
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    assert links[0] == 10_000
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        i: (n, 0) for i, n in enumerate(links)
    }


def near_groups(texts) -> list[int]:
    """The smallest number in each text's group, by comparing all pairs."""

    def runs(text):
        words = re.sub(r"[^\w\s]", "", (text or "").lower()).split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return group


def test_texts_partly_alike_share_a_group_only_through_links(spark):
    chosen = random.Random(5)
    base = prose(77, 300)
    texts = []
    for _ in range(250):
        copy = list(base)
        for at in chosen.sample(range(300), chosen.randrange(3, 12)):
            copy[at] = f"changed{chosen.randrange(10**6)}"
        texts.append(" ".join(copy))
    got = {r.doc_id: r.group_id for r in near_texts.near_text_groups(docs(spark, *texts)).collect()}
    group = near_groups(texts)
    assert 1 < len({*group}) < 250
    assert got == dict(enumerate(group))


def test_copies_alike_only_to_their_original_share_its_group(spark):
    chosen = random.Random(9)
    base = prose(78, 304)
    texts = [" ".join(base)]
    for _ in range(5200):
        copy = list(base)
        for at in chosen.sample(range(7, 297, 10), 6):
            copy[at + chosen.randrange(5)] = f"changed{chosen.randrange(10**6)}"
        texts.append(" ".join(copy))
    got = near_texts.near_text_groups(docs(spark, *texts)).collect()
    assert len(got) == len(texts)
    assert {r.group_id for r in got} == {0}


def test_near_texts_match_brute_force(spark):
    texts = list(ODD)
    for seed in range(12):
        words = prose(seed, 120)
        texts.append(" ".join(words))
        for changes in range(1, 6):
            copy = list(words)
            for at in random.Random(changes).sample(range(120), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    texts += [texts[6], texts[6], ""]
    df = docs(spark, *texts)
    got = {r.doc_id: (r.group_id, r.kept) for r in near_texts.near_text_groups(df).collect()}
    group = near_groups(texts)
    assert got == {i: (g, g == i) for i, g in enumerate(group)}
    repeated = df.union(df.where("doc_id in (6, 7)"))
    kept = near_texts.drop_near_texts(repeated)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*group})


def test_packing_round_trip(spark):
    texts = [*ODD, *(" ".join(prose(i, 7 * i)) for i in range(60))]
    rows = packing.pack_sequences(docs(spark, *texts), capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.piece):
            part = np.array(ids[at : at + r.length], dtype="<u4").tobytes()
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(part))
            at += r.length
        assert at == len(ids) and len(by_doc[i]) == -(-len(ids) // 256)
    total = 0
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
        total += at
    assert len(by_sequence) <= total / 256 * 1.02 + 1
    assert packing.pack_sequences(docs(spark, "a").limit(0)).count() == 0


def test_best_fit_keeps_every_capacity():
    counts = {100: 7, 60: 9, 30: 20, 10: 50}
    place = packing.best_fit(counts, 128, max_documents=4, max_attention=12_000)
    load = {}
    for length, n in counts.items():
        sequence, _ = place.of(np.full(n, length), np.arange(n))
        for s in sequence.tolist():
            load.setdefault(s, []).append(length)
    assert sum(map(len, load.values())) == sum(counts.values())
    for parts in load.values():
        assert sum(parts) <= 128 and len(parts) <= 4 and sum(x * x for x in parts) <= 12_000


def test_quality_counts_match_brute_force(spark):
    texts = [*ODD, "a b c d e f g h " * 4 + "x\n\nx\n x\nx", " ".join(prose(1, 80)), "# * | a$b"]
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs(spark, *texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} \
            if len(windows) < 500 else set(range(len(words)))
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i])[1:6] == expected
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        assert got[i].base_failed == failed and not (failed and got[i].kept)


def test_secrets_and_masks(spark):
    random_key = "q7Zx93LmPw0RtY5uVb2NcKd8"
    texts = [*ODD, f'😀 Password = "hunter2x" and AKIA{"Q" * 16}, {"0af3" * 10}', f"key {random_key} end",
             "token: ab secret=c", "id 123e4567-e89b-12d3-a456-426614174000 and sha256-" + random_key]
    report = {r.doc_id: r for r in secrets.secret_report(docs(spark, *texts)).collect()}
    found = report[6]
    assert (found.n_assign, found.n_access, found.n_hex) == (1, 1, 1)
    assert found.spans == "assign:2:22,access:28:48,hex:50:90"
    assert found.base_sha256 == hashlib.sha256(found.spans.encode()).hexdigest()
    assert report[7].spans == "random:4:28"
    assert report[7].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert all(report[i].spans == "" for i in (0, 1, 2, 3, 4, 5, 8, 9))
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs(spark, *texts)).collect()}
    assert masked[7] == "key [secret] end" and masked[0] is None and masked[5] == texts[5]


def test_secrets_in_links_and_beside_others(spark):
    # All credentials here are made up for the test.
    key = "q7Zx93LmPw0RtY5uVb2NcKd8"
    texts = [
        f"clone https://bot:{key}@host.example/x.git now",
        f"post to https://hooks.example/services/T01/B02/{key}",
        f"see www.example.org/find?lang=en&key={key}&page=2",
        f"AKIA{'Q' * 16}/{key}",
        "https://news.example/2024/05/how-the-river-garden-was-saved-in-2023.html",
        "https://news.example/item/123e4567-e89b-12d3-a456-426614174000",
    ]
    masked = [r.text for r in secrets.mask_secrets(docs(spark, *texts)).orderBy("doc_id").collect()]
    assert all(key not in text and "[secret]" in text for text in masked[:4])
    assert masked[4:] == texts[4:]


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav>Menu</nav>"
        "<header>Site</header><article class=story><h1>Head &amp; tail</h1><p>One\n <b>t</b>wo<br>three"
        "<aside>ad</aside><div class='user-comments'><p>me too</p></div><p>End&nbsp;.</article>"
        "<footer>f</footer></body></html>"
    )
    frame = "<div>Our site</div><div>Read more here</div><p>{}</p><div>Bye</div>"
    pages = [("http://h/a/1", page), ("http://h/b/1", frame.format("first story")),
             ("http://h/b/2", frame.format("second story")), (None, None), (None, ""), ("x", "<p>solo")]
    df = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)],
                               "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.main_text(df).collect()}
    texts = ["Head & tail One two three End .", "first story", "second story", "", "", "solo"]
    assert got == {i: (t, len(t)) for i, t in enumerate(texts)}


def test_mixing_reaches_target_weights(spark):
    big = docs(spark, *["word " * 20] * 4000, source="big")
    small = docs(spark, *["word " * 20] * 500, None, source=None)
    mixed = mixing.mix_sources(big.union(small), total=2.0, smoothing=0.0)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n["big"] == pytest.approx(4500, rel=0.06) and n[None] == pytest.approx(4500, rel=0.1)
    assert set(big.columns) | {"copy"} == set(mixed.columns)
    draws = mixing.poisson_counts(np.arange(50_000), np.full(50_000, 40.0))
    assert draws.mean() == pytest.approx(40, rel=0.01) and draws.var() == pytest.approx(40, rel=0.05)
    assert mixing.mix_sources(big, weights={}).count() == 0


def test_shards_hold_their_limit_and_every_row(spark):
    df = docs(spark, *ODD, *(" ".join(prose(i, 40)) for i in range(300)), source=None)
    df = df.union(df.where("doc_id = 10").crossJoin(spark.range(200)).drop("id"))
    rows = shards.shard_documents(df, max_bytes=5000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in df.collect())
    sizes = {}
    for r in rows:
        sizes.setdefault(r.shard, []).append(len((r.text or "").encode()))
    assert all(sum(s) <= 5000 or len([x for x in s if x]) == 1 for s in sizes.values())


def test_license_families(spark):
    plain = [" ".join(prose(i, 30)) for i in range(60)]
    texts = [*ODD, "Intro\nLicensed under the Apache License, Version 2.0.", "MIT?\nReleased under the MIT License.",
             "My fishing license got wet in the river yesterday, said the old man.", *plain]
    got = {(r.doc_id, r.paragraph): r.family for r in licenses.scan_licenses(docs(spark, *texts)).collect()}
    assert got == {(6, 1): "apache", (7, 1): "mit", (8, 0): "unknown"}


def test_licenses_without_common_licence_words(spark):
    stated = {
        "Text is available under CC BY-SA 4.0.": "creative-commons",
        "Released under GPLv3.": "gpl",
        "Distributed under the terms of the GPL, version 3.": "gpl",
        "Publicado bajo licencia MIT.": "mit",
        "Alle Rechte vorbehalten.": "proprietary",
    }
    plain = [" ".join(prose(i, 30)) for i in range(40)] + ["The", "Under the terms", "Version 3.", "Text"]
    found = licenses.scan_licenses(docs(spark, *stated, *plain)).collect()
    assert {r.doc_id: r.family for r in found} == dict(enumerate(stated.values()))


def test_licenses_learn_from_every_ordinary_paragraph(spark):
    plain = [" ".join(prose(i, 20)) + "\nFree of charge, to any person." for i in range(300)]
    texts = [*plain, "Released under the MIT License.", "Veröffentlicht unter der MIT-Lizenz."]
    found = licenses.scan_licenses(docs(spark, *texts)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(300, 0, "mit"), (301, 0, "mit")}


def test_quality_scores_on_held_out_documents(spark):
    good = [" ".join(prose(i, 60)) + "." for i in range(150)]
    bad = ["!! ".join(prose(i, 60)).upper() for i in range(150)]
    df = docs(spark, *good, *bad, *ODD)
    labels = [(i, int(i < 150), 0) for i in range(300)] + [(5, 0, 0), (None, 1, 0)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = quality_classifier.quality_report(df, table).collect()
    assert len(rows) == 306 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert {r.doc_id for r in held} == {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert all(r.predicted == (r.doc_id < 150) for r in held)


def test_fine_sketches_agree_as_far_as_texts_do():
    rng = np.random.default_rng(5)
    for size in (1, 40, 400, 20_000):
        runs = rng.integers(1, 2**63, 2 * size, dtype=np.uint64) * np.uint64(2)
        for shared in (0, size // 2, size):
            a, b = runs[:size], runs[size - shared : 2 * size - shared]
            found = near_texts._fine_agreement(
                near_texts.fine_sketch(a)[None], near_texts.fine_sketch(b)[None]
            )[0]
            assert abs(found - shared / (2 * size - shared)) < 0.1


def test_layout_names_do_not_hide_the_article():
    # Pages made up for the test.
    for name in ("layout no-sidebar", "has-sidebar", "page with-comments"):
        page = f'<div class="{name}"><article><p>The text.</p><div class="ad-slot">Buy</div></article></div>'
        assert page_text.page_lines(page) == (["The text."], True)
    assert page_text.page_lines('<p>Text</p><div class="left sidebar">Links</div>') == (["Text"], False)


def test_random_strings_of_any_form():
    # Strings made up for the test; they open nothing.
    vocabulary = secrets._vocabulary_file(None)
    random_ones = ["qZxWmPlKjHgFdSaRtYuIoBvN", "Zx93LmPw0RtY5uVb", "q7Zx93Lm.Pw0RtY5u~Vb2NcKd8"]
    for key in random_ones:
        for text in (f"a {key}.", f"commit {key}"):
            at = text.index(key)
            assert secrets.secrets_of(text, vocabulary, 2.0) == [(at, 3, "random", at + len(key))]
    public = [
        "commit 9fceb02d0ae5", "Donaudampfschifffahrtsgesellschaft", "eineinpftzschtzzuein", "v1.12.3-beta.4-rc5",
        "self.assertEqual(self.client.get)", "wait..................", "some_snake_case_name-with-parts",
    ]
    assert all(secrets.secrets_of(text, vocabulary, 2.0) == [] for text in public)


def test_copies_of_a_page_keep_their_article(spark):
    # Pages made up for the test, without an article element.
    story = "<p>The river rose for three days and the old bridge was closed to all.</p><p>{} more came.</p>"
    page = "<div>Our site</div>" + story + "<div>Seen {} times</div>"
    pages = [("http://h/a?x=1", page.format("Many", 5)), ("http://h/a?x=2", page.format("Many", 6)),
             ("http://h/mirror", page.format("Many", 7)), ("http://i/only", page.format("Few", 1))]
    df = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    for parts in (1, 4):
        texts = [r.text for r in page_text.main_text(df.repartition(parts)).collect()]
        assert len(texts) == 4 and all("old bridge" in t and "more came" in t for t in texts)


def test_junk_is_rejected_in_every_language(spark):
    junk = "| 12 | 99 # 7 % 31 * " * 3 + " ".join(f"{i} | {i * 7} # $" for i in range(40))
    rows = [(i, " ".join(prose(i, 80)) + ".", ("en", "pt", None)[i % 3], "a", "x") for i in range(360)]
    rows += [(1000 + i, junk, lang, "a", "x") for i, lang in enumerate(("en", "pt", "it", None))]
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    assert all(r.kept == (i < 1000) and not r.base_failed for i, r in got.items())
    assert quality_rules.judge_documents(docs(spark, "a").limit(0)).collect() == []
