import random
import re

from shopfloor.llm.benchmark_leaks import benchmark_leaks
from shopfloor.llm.licences import known_templates, notices

QUESTION = ("If the baker Anna sells 12 cakes of 3 kg each, and later Anna sells 7 more cakes to Paul, "
            "how much does she earn?")


def test_questions_are_found_with_other_values(spark):
    documents = [
        (1, "Intro. " + QUESTION), (1, "Intro. " + QUESTION),
        (2, "Note: if the baker Maria sells 1,250.5 cakes of 9 kg each, and later Maria sells 8 more cakes to Otto, "
            "how much does she earn? Yes."),
        (3, "If the baker Maria sells 15 cakes of 9 kg each, and later Otto sells 8 more cakes to Otto, how much does she earn?"),
        (4, None), (5, ""), (6, "The baker Anna sells cakes, and nobody asks how much."), (None, QUESTION)]
    benchmark = [(9, QUESTION), (9, QUESTION), (10, None), (11, "too short")]
    found = benchmark_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                            spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.slots_changed) for r in found.collect()} == {(1, 9, False), (2, 9, True), (None, 9, False)}
    assert found.count() == 3


def test_one_changed_name_does_not_hide_a_copy(spark):
    changed = QUESTION.replace("later Anna", "later Maria")
    found = benchmark_leaks(spark.createDataFrame([(1, changed)], "doc_id long, text string"),
                            spark.createDataFrame([(9, QUESTION)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.slots_changed) for r in found.collect()] == [(1, 9, False)]


def test_notices_match_comparing_every_stretch():
    known = known_templates()
    text = ("Some words. Released under the MIT License. More words, then: this work is licensed under the GNU General\n"
            "Public License, version 3. The end of the text is licensed to nobody.")
    found = notices(text, known)
    assert [(n["licence"], n["first_word"]) for n in found] == [("MIT", 2), ("GPL-3.0", 10)]
    words = text.lower().replace(".", " ").replace(",", " ").replace(":", " ").split()
    for template in known:
        size = len(template.words)
        for first in range(len(words) - size + 1):
            stretch = words[first:first + size]
            shared = len(set(zip(stretch, stretch[1:])) & template.bigrams)
            if 2 * shared / (len(template.bigrams) + size - 1) >= 0.8:
                assert any(n["first_word"] < first + size and first < n["first_word"] + n["words"] for n in found)
    assert notices("", known) == [] and notices("the mit license", known) == []


def test_variants_and_versions_of_licences_are_told_apart():
    known = known_templates()
    work = "This work is licensed under "
    for text, licence in {
            work + "a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
            work + "a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
            work + "a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
            work + "a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
            work + "the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
            work + "the GNU Genral Public License, version 3.": "GPL-3.0",
            "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
            "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "Released under the GPLv2 or later.": "GPL-2.0-or-later",
            "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0", "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
            "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
            "version.": "LGPL-2.1-or-later"}.items():
        assert [n["licence"] for n in notices("Some words. " + text + " More words.", known)] == [licence], text
    both = notices("Licensed under the MIT license or the Apache License, Version 2.0.", known)
    assert [n["licence"] for n in both] == ["MIT", "Apache-2.0"]


def test_questions_are_found_in_any_letter_case(spark):
    german = "Der Bauer Franz verkauft dem Müller Otto am Markt drei Säcke Weizen und zwei Säcke Roggen, wie viel Korn bleibt?"
    documents = [(i, "Intro. " + text) for i, text in enumerate(
        change(question) for question in (QUESTION, german) for change in (str.lower, str.upper, str.title))]
    found = benchmark_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                            spark.createDataFrame([(1, QUESTION), (2, german)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.slots_changed) for r in found.collect()} == {(i, 1 + i // 3, False) for i in range(6)}


def test_short_questions_are_found_word_for_word(spark):
    documents = [(1, "Quiz: What is the capital of France? Paris."), (2, "What is the capital of Spain?"), (3, "what is 7 plus 5"),
                 (4, "What is 7 plus 6?"), (5, "")]
    benchmark = [(1, "What is the capital of France?"), (2, "What is 7 plus 5?"), (3, ""), (4, None), (5, "?")]
    found = benchmark_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                            spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.slots_changed) for r in found.collect()} == {(1, 1, False), (3, 2, False)}


def test_windows_in_common_match_comparing_all_texts(spark):
    # Made-up texts of few different words, so that many windows repeat.
    chance = random.Random(7)
    words = [chr(ord("a") + i) * 3 for i in range(3)]
    items = {i: [chance.choice(words) for _ in range(chance.choice([9, 12, 16]))] for i in range(12)}
    texts = {i: [chance.choice(words) for _ in range(120)] for i in range(30)}
    for i in range(0, 30, 3):
        texts[i][50:50] = items[i % 12][:13]
    found = benchmark_leaks(spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))

    def windows(text):
        return [tuple(text[i:i + 8]) for i in range(len(text) - 7)]

    expected = {(d, i, shared) for d, text in texts.items() for i, item in items.items()
                if (shared := sum(w in windows(text) for w in windows(item))) >= min(6, len(windows(item)))}
    assert expected and {(r.doc_id, r.item_id, r.windows_found) for r in found.collect()} == expected


def test_names_that_go_on_are_no_notices():
    known = known_templates()
    for text in ("available under the MIT OpenCourseWare programme", "provided under the Ruby hotel brand", "published under ISC rules"):
        assert notices(text, known) == []
    for text in ("Released under MIT.", "released under MIT (see below)", "released under MIT by Ann", "licensed under the MIT licence"):
        assert [n["licence"] for n in notices(text, known)] == ["MIT"]


def test_a_whole_licence_text_is_one_notice():
    known = known_templates()
    # A made-up short form: heading, a word on another licence, the end of the terms, and the appendix.
    licence = ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n You may combine it with a work licensed under version 3 of the GNU "
               "Affero General Public License. END OF TERMS AND CONDITIONS\n How to apply: This program is free software: you can "
               "redistribute it under the terms of the GNU General Public License. "
               "Read <https://www.gnu.org/licenses/why-not-lgpl.html>.")
    found = notices(f"Intro. {licence} Pictures are released under the MIT License. {licence}", known)
    size = len(re.findall(r"\w+", licence))
    assert [(n["licence"], n["first_word"], n["words"]) for n in found] == [
        ("GPL-3.0", 1, size), ("MIT", 1 + size + 2, 5), ("GPL-3.0", 1 + size + 7, size)]
    heading = licence[:licence.index(" You")]
    assert [(n["licence"], n["words"]) for n in notices(heading + " and more", known)] == [("GPL-3.0", 9)]
