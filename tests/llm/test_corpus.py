"""Corpus operators against plain-Python versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradepulse.llm import (
    chat, components, corpus, decontamination, exact_dedup, languages, licenses, line_dedup, main_text, mixing, near_dups,
    page_layouts, pseudonyms,
)
from tradepulse.llm.html_blocks import blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaks string, score string, removed_chunks int, `key` int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]


def texts() -> list[str | None]:
    base = prose(1, 120)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 120, 9)]
    passage = "\n".join(" ".join(prose(50 + i, 9)) for i in range(8))
    return [
        None, "", " \t\n", "one", "One", "one two three", "Two words \x0b x", " ".join(base), " ".join(base).upper(), " ".join(base) + "  ",
        *near, " ".join(prose(2, 40)) + "\n" + passage, " ".join(prose(3, 30)) + "\n" + passage + "\nend", "é" * 50, "long " * 60_000,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "x", "y", 1, 2) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "one", None, None, None, None, None, None, None)], SCHEMA)


def test_exact_duplicates(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id is None, doc_id))
    expected = Counter(
        (doc_id, min(group)[2], len(group), hashlib.sha256(norm.encode()).hexdigest())
        for norm, group in groups.items() for _, _, doc_id in group
    )
    got = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def brute_components(rows: list[tuple[int | None, str | None]]) -> set[tuple]:
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets.append((doc_id, runs))
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(sets):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return {(doc_id, len(runs), least.get(find(i))) for i, (doc_id, runs) in enumerate(sets)}


def test_near_duplicates(docs):
    got = near_dups.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {tuple(r) for r in got} == brute_components([(r.doc_id, r.text) for r in docs.collect()])


def test_a_family_of_many_pieces_keeps_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "PIECE", 8)
    rng, base, rows = random.Random(4), prose(9, 90), []
    for i in range(90):
        changed = list(base)
        for k in rng.sample(range(90), rng.choice([0, 1, 2, 3, 4])):
            changed[k] = f"new{i}"
        rows.append((i, " ".join(changed)))
    got = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == brute_components(rows)


def test_links_outside_the_core_of_a_family(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "PIECE", 8)
    rng, base, texts = random.Random(6), prose(9, 100), []
    for i in range(60):
        changed = base[:rng.choice([100, 100, 92, 85])]
        for k in rng.sample(range(80), rng.choice([0, 1, 4, 5, 9])):
            changed[k] = f"new{i}"
        texts.append(changed)
        if i % 6 == 0:
            texts.append([*changed[:-2], "other", "end"])
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    expected = brute_components(rows)
    assert 3 < len({c for _, _, c in expected}) < len(rows) - 20
    got = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == expected


def test_components_of_a_long_chain(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (100, 101)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(40)}, 100: 100, 101: 100}


def test_repeated_passages(docs):
    before = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    got = line_dedup.drop_repeated_passages(docs)
    assert got.columns == [c for c in docs.columns if c != "removed_chunks"] + ["removed_chunks"] and got.count() == docs.count()
    after = {r.doc_id: r for r in got.collect() if r.doc_id is not None}
    changed = {i for i, r in after.items() if r.text != before[i]}
    second = next(i for i, t in before.items() if t and t.endswith("\nend"))
    assert changed == {i for i, r in after.items() if r.removed_chunks} and second in changed and second - 1 not in changed
    assert set(after[second].text.split("\n")) < set(before[second].split("\n")) and after[second].n_chars == len(after[second].text)


def test_short_passages_are_found_between_any_lines(spark):
    passage = [" ".join(prose(90 + i, n)) for i, n in enumerate((27, 31))]
    rows = [(i, "\n".join([" ".join(prose(200 + i, 12)), *passage, " ".join(prose(300 + i, 30))])) for i in range(30)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1]
    assert all(got[i].split("\n") == [x for x in text.split("\n") if x not in passage] for i, text in rows[1:])


def test_nothing_is_left_of_repeated_documents(spark):
    sizes = [30, 4, 28, 3, 40, 5, 6, 27, 2]
    lines = [" ".join(prose(500 + i, n)) for i, n in enumerate(sizes)]
    other = " ".join(prose(600, 30))
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines)), (3, "\n".join([other, *lines])), (4, f"{lines[1]}\n{' '.join(prose(601, 30))}"),
            (5, "\n\n" + "\n\n".join(lines[:3])), (6, "\n\n".join(lines[:3]) + "\n"), (7, "one short line"), (8, "one short line"),
            (9, "a b\nc d"), (10, "e f\ng h"), (11, "a b\nc d")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2] == got[6] == got[11] == "" and got[3] == other
    assert all(got[i] == text for i, text in rows if i in (1, 4, 7, 8, 9, 10))


def test_line_chunks_join_to_the_text(docs):
    joined = F.array_join(F.transform(line_dedup.line_chunks(F.col("text")), lambda c: c["text"]), "\n")
    assert docs.where(joined != F.coalesce("text", F.lit(""))).count() == 0


def test_licenses(spark):
    notice = (
        "# Copyright 2020 Someone\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n"
        "# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at\n#\n#  http://x.org\n"
    )
    rows = [(1, notice), (2, "Text.\nReleased under the MIT Licence.\nMore"), (3, None), (4, ""), (5, "a license plate"),
            (6, "You may not use this file except in compliance with the License.")]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].licenses for i in range(1, 7)] == [["Apache-2.0"], ["MIT"], [], [], [], []]
    assert got[1].unexplained_ids == [] and got[6].unexplained_ids == ["ApacheUse"]
    named = [f"released under {name}" for names in licenses.NAMES.values() for name in names]
    assert all(re.search(licenses.STEMS, text) for text in [*named, *(t for known in licenses.SENTENCES.values() for t in known)])


def test_statements_in_many_forms(spark):
    # Made-up notices.
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.\n\n"
    )
    stated = {
        bsd + "3. Neither the name of Example\nWorks, Inc. nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.": ["BSD-3-Clause"],
        bsd: ["BSD-2-Clause"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
        "# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\ncode": ["GPL-2.0-only"],
        "Licensed under the MIT License.\nSPDX-License-Identifier: MIT": ["MIT"],
        "The library is distributed under the terms of the GNU Lesser General Public License, version 2.1 or later.": ["LGPL-2.1-or-later"],
        "This tool is released under LGPLv3.": ["LGPL-3.0"], "Licensed under the Apache License 2.0.": ["Apache-2.0"],
        "This code is available under the GPL v3.": ["GPL-3.0"], "Released under\nthe MIT licence": ["MIT"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This page is licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "We asked whether it was licensed under the GPL v3 at all.": [], "Our licence is like the MIT License but longer.": [],
        "They agreed to limit the permission.": [], "SPDX-License-Identifier:": [],
    }
    rows = spark.createDataFrame(list(enumerate(stated)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(rows).collect()}
    assert {text: got[i] for i, text in enumerate(stated)} == stated


def test_licence_lines_without_a_full_stop_before_them(spark):
    rows = [(1, "A heading\nReleased under the MIT License\nand more text"), (2, "last words\nThis work is licensed under a Creative\nCommons "
            "Attribution 4.0 International License."), (3, "text released under the MIT License\nand more")]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["CC-BY-4.0"], 3: []}


def test_leaks_with_edits(spark):
    item = " ".join(prose(20, 20))
    edited = item[:30] + "#" + item[31:60] + item[61:]
    rows = [(1, f"before {item.upper()} after"), (2, edited), (3, item[:len(item) // 2]), (4, None), (5, "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (10, item + " and a different end " * 3)], "item_id long, text string")
    for block_chars in (4_000_000, 100):
        found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items, block_chars=block_chars)
        got = {(r.doc_id, leak.item_id, leak.distance) for r in found.collect() for leak in r.leaks}
        assert got == {(1, 7, 0), (2, 7, 2)}


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Ten  chars"), (2, "7"), (3, " "), (4, "")], "item_id long, text string")
    rows = {"ten chars": [1], "(Ten\nchars) 17 7th": [1], "often chars": [], "ten charsets": [], "a 7, b": [2], "ten char": [], "xten chars ten chars": [1]}
    found = decontamination.find_leaks(spark.createDataFrame([(t,) for t in rows], "text string"), items).collect()
    assert {r.text: sorted(leak.item_id for leak in r.leaks) for r in found} == rows


def test_chats_read_back(spark):
    hostile = ["\\### user\n\n</turn>\n", "#### \\\\</turn>\\", "", None, "é" * 3000]
    rows = [(c, t, ["system", "user", "assistant", None][(c + t) % 4], hostile[(c * t) % 5]) for c in range(6) for t in range(9)]
    turns = spark.createDataFrame([*rows, (None, None, "a\nb", "x")], "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(turns, window_tokens=300, history_tokens=60)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in {r[0] for r in rows}:
        said = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in said if role == "assistant")
        assert got[conv].n_turns == 9 and got[conv].loss_chars == len(learnt)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert got[None].n_turns == 1 and windows.where("conv_id = 1").count() > 1


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1))), rng.choice(["a", "b", "c", "d", None])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", "e"), (None, "x y", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 5 and target[s] <= 2 * sizes[s] for s in target)
    assert {tuple(r) for r in mixing.mix_sources(df).collect()} == {tuple(r) for r in got}


def test_mix_shares_words_by_weight_and_size(spark):
    # Made up: sources of equal size, one that is too small for its share, and one very long text.
    sizes = {"a": [10] * 100, "b": [10] * 100, "c": [10] * 100, "d": [4] * 5, None: [900] + [1, 2, 3, 4, 5] * 20}
    rows = [(i, "w " * n, source) for i, (source, n) in enumerate((s, n) for s, every in sizes.items() for n in every)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    weight, total = {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}, {s: sum(every) for s, every in sizes.items()}
    free, left = set(weight), 1.5 * sum(total.values())
    want = {}
    while over := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * total[s]}:
        want |= {s: 2 * total[s] for s in over}
        free, left = free - over, left - sum(2 * total[s] for s in over)
    want |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    taken = Counter()
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == total[r.source]
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 5 for s in want)


def test_stages_with_null_and_repeated_doc_ids(spark):
    one, two, three = (" ".join(prose(700 + i, 60)) for i in range(3))
    rows = [(1, one, "a"), (1, one, "a"), (1, two, "a"), (None, three, "a"), (None, three, "a"), (None, one, "a"), (2, two, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_near_duplicate(spark, table, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, one), (1, two), (None, three)])
    mixed = corpus_pipeline.mix_by_weight(spark, table, "").collect()
    assert {r.doc_id for r in mixed} == {1, 2, None} and len(mixed) <= len(rows)
    assert abs(sum(r.taken for r in mixed) - mixed[0].target) <= 30


def test_pseudonyms_turn_back():
    key = b"k" * 32
    for text in [
        "4111 1111 1111 1111 is 4111111111111111", "+1 (143) 555-9258", "2024-02-29, 29/02/2024, 02/29/2024", "at 67.190.110.215.",
        "jo.Doe+1@mail.example.com", "password=a9ce335683f9772ddc", "GB82 WEST 1234 5698 7654 32", "123-45-6789",
    ]:
        changed, count = pseudonyms.pseudonymise(text, key)
        assert changed != text and count and pseudonyms.pseudonymise(changed, key, back=True)[0] == text
    first, second = pseudonyms.pseudonymise("4111 1111 1111 1111 is 4111111111111111", key)[0].split(" is ")
    assert first.replace(" ", "") == second
    assert pseudonyms.pseudonymise("order 4111111111111112 of 31/31/2024", key)[1] == 0


def test_phone_numbers_and_dates_in_many_forms():
    # Made-up numbers. All forms of one value get one pseudonym, and turn back whatever the key.
    same = [
        ["+44 20 7946 0958", "+442079460958", "+44 (207) 946-0958", "+44-20-7946-0958"], ["+49 1512 3456789", "+4915123456789"],
        ["5551234567", "555-123-4567", "(555) 123 4567"], ["+1 143 555 9258", "+11435559258"], ["+358 40 1234567", "+358401234567"],
    ]
    for turn in range(40):
        key = bytes([turn]) * 32
        for forms in same:
            changed = [pseudonyms.pseudonymise(f"call {text}, or", key) for text in forms]
            assert all(count == 1 for _, count in changed) and len({re.sub(r"\D", "", new) for new, _ in changed}) == 1
            assert [pseudonyms.pseudonymise(new, key, back=True)[0] for new, _ in changed] == [f"call {text}, or" for text in forms]
        dates = [pseudonyms.pseudonymise(text, key)[0] for text in ("1/2/1990", "01/02/1990", "1990-02-01", "1.2.1990", "3/25/2001", "11/12/1999")]
        padded = ["/".join(part.zfill(2) for part in re.split("[/.]", dates[i])) for i in (0, 3)]
        assert padded == [dates[1]] * 2 and dates[2].split("-")[::-1] == dates[1].split("/")
        back = [pseudonyms.pseudonymise(new, key, back=True)[0] for new in dates]
        assert back == ["1/2/1990", "01/02/1990", "1990-02-01", "1.2.1990", "3/25/2001", "11/12/1999"]
    for text in ("a 1700000000 b", "+12 34", "0.5551234567", "1/2/3", "id-5551234567", "13/13/1990"):
        assert pseudonyms.pseudonymise(text, b"k" * 32) == (text, 0)


def test_secrets_in_capitals_and_cards_before_other_digits():
    # Made-up secrets and well-known test card numbers.
    key = b"k" * 32
    for text, hidden in (
        ("TOKEN = Zx81Kq02Lm", "Zx81Kq02Lm"), ("Api_Key: Zx81Kq02Lm", "Zx81Kq02Lm"), ("4111 1111 1111 1111 123", "4111 1111 1111 1111"),
        ("4111 1111 1111 1111 12/26", "4111 1111 1111 1111"), ("3782 822463 10005 1234", "3782 822463 10005"),
        *((f"4111111111111111 {code}", "4111111111111111") for code in range(100, 200)),
    ):
        changed, count = pseudonyms.pseudonymise(text, key)
        assert count == 1 and hidden not in changed and pseudonyms.pseudonymise(changed, key, back=True)[0] == text


def test_very_long_secrets_and_names_turn_back():
    # Made-up secrets and mail names.
    key = b"k" * 32
    for hidden in ("aB3" * 4000, "0123456789abcdef" * 500):
        for text in (f"password={hidden}", f"{hidden}@mail.example.com"):
            changed, count = pseudonyms.pseudonymise(text, key)
            assert count == 1 and len(changed) == len(text) and hidden[:300] not in changed
            assert pseudonyms.pseudonymise(changed, key, back=True)[0] == text


def test_languages_on_held_out_documents(spark, data_dir):
    table = corpus.documents(spark, f"{data_dir}/sf0.01")
    got = languages.identify_languages(table, table.where(~languages.held_out()), rows_per_language=150)
    right = got.where(languages.held_out()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_short_and_unspaced_texts(spark):
    # Made-up languages: one with short texts only, one without spaces, one with long texts.
    rng = random.Random(5)

    def letters(alphabet: str, n: int) -> str:
        return "".join(rng.choices(alphabet, k=n))

    def text(lang: str) -> str:
        if lang == "unspaced":
            return letters("abcdefgh", 300)
        return " ".join(letters("ijklmnop" if lang == "short" else "qrstuvwx", 5) for _ in range(6 if lang == "short" else 80))

    labelled = spark.createDataFrame([(text(lang), lang) for lang in ("short", "unspaced", "long") for _ in range(40)], "text string, lang string")
    rows = [(text(lang), lang) for lang in ("short", "unspaced", "long") for _ in range(5)]
    rows.append((letters("qrstuvwx", 20) + letters("abcdefgh", 200), "unspaced"))
    got = languages.identify_languages(spark.createDataFrame(rows, "text string, lang string"), labelled)
    assert got.where("lang != lang_pred").count() == 0


def test_languages_of_odd_texts(spark, docs):
    got = {r.doc_id: r for r in languages.identify_languages(docs, docs.where("doc_id < 0")).collect()}
    assert all(r.lang_pred == "und" and r.score == 0 for r in got.values())


def test_article_of_unseen_pages():
    model, rng = main_text.trained_labeller(), random.Random(77)
    right = total = 0
    for page, truth in (page_layouts.example_page(rng) for _ in range(200)):
        found = blocks(page)
        assert len(found) == len(truth)
        if found:
            right += sum((model.probabilities([found])[0] >= 0.5) == truth)
            total += len(truth)
    assert right / total > 0.98


def test_article_text(spark):
    page = (
        '<body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>A title</h1><p>First &amp; <b>bold</b>\n  text, long enough to read.'
        "<p>Second part, with 1 &lt; 2.</article><script>var a = '</p>'</script><footer>&copy; us</footer>"
    )
    rows = [(1, page), (2, None), (3, "")]
    got = {r.page_id: r.main_text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got == {1: "A title\nFirst & bold text, long enough to read.\nSecond part, with 1 < 2.", 2: "", 3: ""}


def test_broken_pages_take_linear_time():
    started = time.monotonic()
    for piece in ("<a ", "<!", "<a '", '<a "', "<p x=<"):
        assert len(blocks(f"<p>before</p>{piece * 50_000}")) >= 1
    assert time.monotonic() - started < 10
    assert [b.text for b in blocks('<p title="a > b">kept <b class=x>all</b></p><p>2 < 3')] == ["kept all", "2 < 3"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_dedup.exact_duplicates(none), near_dups.near_duplicates(none), line_dedup.drop_repeated_passages(none),
        licenses.find_licenses(none), decontamination.find_leaks(none, items), mixing.mix_sources(none),
        languages.identify_languages(none, none), pseudonyms.pseudonymise_documents(none, "key"), chat.read_back(chat.format_chats(turns)),
    ):
        assert result.count() == 0
