"""All texts, addresses, cards and messages here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from salescope.llm import decontaminate, licenses, pii, quality, quotes, url_filter

WORDS = ("alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november "
         "oscar papa quebec romeo sierra tango").split()
ITEM = " ".join(WORDS)


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_contaminated_tolerates_replaced_words(spark):
    replaced = [w if i % 6 != 3 else "other" for i, w in enumerate(WORDS)]
    texts = ["Before. " + ITEM.title().replace(" ", ", ") + " after", "x " + " ".join(replaced),
             " ".join(reversed(WORDS)), None, "", ITEM[:30], "filler " * 50_000 + ITEM]
    bench = spark.createDataFrame([(7, ITEM), (8, ITEM), (9, "too short"), (10, None)],
                                  "item_id long, text string")
    got = decontaminate.contaminated(docs_of(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(d, i) for d in (0, 1, 6) for i in (7, 8)}
    assert {r.start for r in got if r.doc_id == 6} == {50_000}
    assert decontaminate.contaminated(docs_of(spark, texts), bench.limit(0)).count() == 0


def test_contaminated_by_short_items_word_for_word(spark):
    items = ["What is the capital city of France?", "one two three four", "one two three", "a b c d e f g"]
    texts = ["Quiz: what is the capital city of France", "What is the capital town of France?", "One, two; three four",
             "four one two three", "x a b c d e f h", "z a b c d e f g a b c d", "what is the capital", ITEM]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.contaminated(docs_of(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in got} == {(0, 0, 1), (2, 1, 0), (5, 3, 1)}


def test_contaminated_equals_brute_force(spark):
    # Made-up texts of few words, so that items also occur by chance and in part.
    rng = random.Random(9)
    items = [[rng.choice("abcd") for _ in range(rng.randint(4, 10))] for _ in range(30)]
    texts = [[rng.choice("abcd") for _ in range(rng.randint(0, 60))] for _ in range(60)]
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if any(text[at:at + len(item)] == item for at in range(len(text)))}
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)],
                                  "item_id long, text string")
    got = decontaminate.contaminated(docs_of(spark, [" ".join(t) for t in texts]), bench, least_share=1.0)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and len(expected) > 20


def test_licenses_by_closest_template(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = ["Some prose.\n" + notice + "\nMore prose", "released under\nthe MIT license", None, "",
             "word " * 100_000, "Nothing about licensing here, only plain words."]
    got = licenses.find_licenses(docs_of(spark, texts)).collect()
    assert {(r.doc_id, r.license, r.dice) for r in got} == {(0, "GPL-3.0", 1.0), (1, "MIT", 1.0)}


def test_licenses_inside_longer_passages(spark):
    # Made-up documents around published notices.
    gnu = ("This {} is free software{} you can redistribute it and/or\n# modify it under the terms of the GNU {} "
           "General Public License as published by\n# the Free Software Foundation{} either version {} of the "
           "License, or (at your option) any later version.")
    texts = {"MIT": "This package is maintained by the core team. Released under the MIT License.",
             "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
                    "provided that the following conditions are met:\n1. Redistributions of source code must retain "
                    "the above copyright\n   notice, this list of conditions and the following disclaimer.\n"
                    "2. Redistributions in binary form must reproduce the above copyright\n   notice.",
             "LGPL-2.1": gnu.format("library", ";", "Lesser", ";", "2.1"),
             "AGPL-3.0": gnu.format("program", ":", "Affero", ",", "3"),
             "GPL-2.0": gnu.format("program", ";", "", ";", "2"),
             "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. "
                        "If a copy of the MPL was not distributed with this\n * file, You can obtain one at "
                        "https://mozilla.org/MPL/2.0/. */\nimport os"}
    got = licenses.find_licenses(docs_of(spark, texts.values())).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(texts))


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    texts = ["Card 4111 1111 1111 1111, again 4111111111111111.", "4111111111111111", "4111111111111112",
             "ann.lee7@mail.example on 2020-02-29 from 10.1.2.3", "version 4.0, 2020-02-30, 300.1.1.1",
             None, "", "+1 (555) 010-9999 or 555-010-9999"]
    docs = docs_of(spark, texts)
    got = [r.text for r in pii.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    card = got[1]
    assert card != texts[1] and len(card) == 16 and card.isdigit()
    assert got[0].replace(" ", "") == f"Card{card},again{card}."
    assert spark.range(1).select(pii.valid_check_digit(F.lit(card))).first()[0]
    assert got[2] == texts[2] and got[4:7] == texts[4:7]
    assert "ann.lee7" not in got[3] and "2020-02-29" not in got[3] and "10.1.2.3" not in got[3]
    one, two = got[7].split(" or ")
    assert "".join(filter(str.isdigit, one))[1:] == two.replace("-", "") != "5550109999"
    assert pii.pseudonymise(docs, "other").where("doc_id = 1").first().text != card


def test_cards_beside_other_numbers(spark):
    # Made-up texts around a published test card number.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    forms = ["{} 12/25", "{} 123", "{} 12/25 123", "{}-123", "{}/123", "7 {}", "2024 {} 12 25 999", "{} {}", "{}"]
    texts = [form.replace("{}", c) for form in forms for c in (card, spaced)]
    texts += [f"{card} 03/04/1985", f"{spaced} 555-010-9999"]
    got = [r.text for r in pii.pseudonymise(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    new = got[len(forms) * 2 - 2]
    new_spaced = " ".join(new[i:i + 4] for i in range(0, 16, 4))
    assert new != card
    assert got[:len(forms) * 2] == [form.replace("{}", c) for form in forms for c in (new, new_spaced)]
    assert got[-2].startswith(new) and "1985" not in got[-2]
    assert got[-1].startswith(new_spaced) and "010-9999" not in got[-1]


def test_accounts_addresses_and_plain_numbers(spark):
    # Published example accounts; the other numbers are made up.
    personal = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32",
                "NO93 8601 1117 947", "123-45-6789", "899-99-9999", "2001:db8:85a3:0:0:8a2e:370:7334",
                "fe80::1ff:fe23:4567:890a", "4155552671", "415-555-2671"]
    other = ["DE88 3704 0044 0532 0130 00", "000-12-3456", "666-12-3456", "123-00-4567", "a[1::2] at 12:30:45",
             "std::dead::beef", "1600000000", "12345678901", "3.1415926535"]
    docs = spark.createDataFrame([(i, f"See {v}, AND more.", "kept") for i, v in enumerate(personal + other)],
                                 "doc_id long, text string, _found string")
    rows = pii.pseudonymise(docs, "key").orderBy("doc_id").collect()
    assert {r._found for r in rows} == {"kept"}
    new = [r.text[4:-11] for r in rows]
    assert [n for n, old in zip(new, personal + other) if n == old] == other
    assert [r.personal_values for r in rows] == [1] * len(personal) + [0] * len(other)
    for old, changed in zip(personal, new):
        assert [c.isalnum() or c for c in old] == [c.isalnum() or c for c in changed]
    assert new[0].replace(" ", "") == new[1] and new[8] == new[9].replace("-", "")
    for account in new[1:4]:
        code = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
    again = spark.createDataFrame([(i, v) for i, v in enumerate(new[4:8])], "doc_id long, text string")
    assert pii.pseudonymise(again, "key").where("personal_values = 1").count() == 4


@pytest.mark.parametrize("factors", [(17, 61), (10, 10)])
def test_number_permutation_is_one_to_one(spark, factors):
    n = factors[0] * factors[1]
    moved = spark.range(n).select(pii.permute_number(F.col("id"), factors, "k", "t").alias("x"))
    assert sorted(r.x for r in moved.collect()) == list(range(n))


def test_character_permutation_is_one_to_one(spark):
    moved = spark.range(1000).select(pii.permute_characters(
        F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t").alias("x")).distinct()
    assert moved.where(F.col("x").rlike(r"^\d{3}$")).count() == 1000


RULES = [url_filter.HostRule("net", "/", "block"), url_filter.HostRule("good.net", "/en/", "allow")]


def test_urls_by_curated_and_mined_rules(spark):
    bad = [(f"http://x{i}.org/spam/{i}", i % 10 != 0) for i in range(50)]
    fine = [(f"http://x{i}.org/news/{i}", False) for i in range(150)]
    mined = url_filter.mine_block_rules(spark.createDataFrame(bad + fine, "url string, bad boolean"),
                                        least_support=0.05)
    assert [r.parts for r in mined.collect()] == [["path=spam"]]
    urls = ["http://A.Good.NET/en/1", "http://good.net/de", "http://net", None, "no address",
            "http://y.org/spam/1?q=/", "http://y.org/news#x", "http://É.net/?x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.judge_urls(pages, RULES, mined).collect()}
    assert got == {
        0: ("a.good.net", "/en/1", "good.net/en/", "allow"), 1: ("good.net", "/de", "net/", "block"),
        2: ("net", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("y.org", "/spam/1", None, "block"), 6: ("y.org", "/news", None, "allow"),
        7: ("É.net", "/", "net/", "block")}


def test_conversations_from_quotes(spark):
    rows = [(1, "First words"), (2, "Second\n> first  WORDS!"), (3, "Third\n> Second\n> > First words"),
            (4, "Lost\n> nobody said this"), (5, None), (6, "First words"), (7, "Late\n> First words")]
    got = {r.message_id: (r.parent, r.root, r.depth, r.own_text) for r in quotes.link_quotes(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (None, 1, 0, "First words"), 2: (1, 1, 1, "Second"), 3: (2, 1, 2, "Third"),
                   4: (None, 4, 0, "Lost"), 5: (None, 5, 0, ""), 6: (None, 6, 0, "First words"),
                   7: (1, 1, 1, "Late")}


def test_conversations_from_partial_quotes(spark):
    # Made-up messages.
    first = "Shall we meet on Monday? I can bring the plans.\n\nThe hall is booked until noon."
    rows = [(1, first), (2, "Thanks.\n\nThe train leaves at nine sharp."),
            (3, "> The hall is booked until noon.\nThat is enough."),
            (4, "> Shall we meet on Monday?\nYes.\n> The hall is booked until noon.\nGood."),
            (5, "> The train leaves at nine sharp.\nLate!\n> I can bring\n> the plans.\nPlease do."),
            (6, "> That is enough.\n> > The hall is booked\nFine."), (7, "> Nobody said so.\nOh.")]
    got = {r.message_id: r.parent for r in quotes.link_quotes(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: 3, 7: None}


def test_quality_on_held_out_labels(spark):
    docs = []
    for i in range(1200):
        words = [WORDS[(i * 7 + j * j) % 20] for j in range(30 + i % 50)]
        text = " ".join(words) if i % 4 else " ".join(f"{w.upper()}!!" for w in words)
        docs.append((i, text, "en", f"src{i % 3}"))
    docs += [(2000, None, None, None), (2001, "", "en", None), (2002, " ".join(WORDS * 3000), "en", "src1")]
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int")
    got = {r.doc_id: r.keep for r in quality.score_documents(rows, labels).collect()}
    assert len(got) == len(docs)
    assert sum(got[i] == (i % 4 > 0) for i in range(600, 1200)) >= 594
    assert (got[2000], got[2001], got[2002]) == (False, False, True)
    unlabelled = quality.score_documents(rows, labels.limit(0))
    assert unlabelled.where("keep").count() == len(docs) - 2


def test_quality_of_documents_that_differ_only_in_their_words(spark):
    # Made-up texts: all have the same shape, source and length; bad ones use other words.
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    docs = [(i, " ".join(rng.choice(vocabulary[i % 2::2] + vocabulary[:100]) for _ in range(60)), "en", "web")
            for i in range(1600)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, quality int")
    got = {r.doc_id: r.keep for r in quality.score_documents(rows, labels).collect()}
    assert sum(got[i] == bool(i % 2) for i in range(800, 1600)) >= 780
