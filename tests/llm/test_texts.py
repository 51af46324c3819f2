"""Operators on single texts: quality rules, personal data, licences, toxicity, piece encoding."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tidemark.llm import licenses, pieces, pii, quality, toxicity

SCHEMA = "doc_id long, text string, quality string, personal string, licenses string, toxicity string"
GOOD = "This is a plain sentence with more than ten words in it."
OTHER = "Another line tells of gardens, rivers and old stone bridges near the town."


def frame(spark, *texts):
    """Documents whose further columns have the names that the operators add."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)], SCHEMA)


def test_quality_keeps_clean_text_and_drops_failed_lines(spark):
    menu = "Home | News | About"
    df = frame(spark, GOOD, None, "", f"{GOOD}\n{OTHER}\n{menu}", "\n".join([menu] * 9), " ".join(f"w{i}***" for i in range(20)), GOOD)
    rows = {r.doc_id: r for r in quality.clean_documents(df).collect()}
    assert sorted(rows) == [0, 3, 6]
    assert rows[0].text == GOOD and rows[0].quality == "a"
    assert menu not in rows[3].text
    assert quality.clean_documents(df.limit(0)).count() == 0


def test_repeated_words_counts_every_word_of_a_repeated_window_once():
    words = b"a b c d e f a b c d e g".split()
    assert quality.repeated_words(words) == 10
    assert quality.repeated_words([b"x"] * 9) == 9
    assert quality.repeated_words(words[:4]) == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


@settings(max_examples=300, deadline=None)
@given(st.text("a1.@- +é", max_size=30))
def test_addresses_equal_the_plain_pattern(text):
    assert list(pii._emails(text)) == [m.span() for m in EMAIL.finditer(text)]


def test_personal_data(spark):
    # The card, account and phone numbers are made up for the test.
    text = "Card 4539 1488 0343 6467, not 4539 1488 0343 6468. Call +1 (555) 010-9999. Host 10.0.0.300 or 10.0.0.3. IBAN GB82 WEST 1234 5698 7654 32."
    found = {(s.kind, text[s.start : s.end]) for s in pii.find_spans(text)}
    assert found == {
        ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.3"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    }
    rows = pii.redacted_documents(frame(spark, "é me@example.org", None, "clean")).collect()
    assert [r.text for r in rows] == ["é <EMAIL>", None, "clean"] and rows[0].personal == "b"
    assert len(pii.find_spans("1" * 100_000 + "+" * 1000)) == 0


def test_account_numbers_and_long_secrets_are_found_whole():
    # Made-up text: a published example account number and an invented token.
    one, two, token = "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "a1B2" * 100
    for text in (f"IBAN {one} BIC", f"{one} {two} EUR", f"token: {token}"):
        found = {text[s.start : s.end] for s in pii.find_spans(text) if s.kind in ("iban", "secret")}
        assert found == {part for part in (one, two, token) if part in text}


def test_related_licences_are_told_apart():
    index = licenses.TemplateIndex(licenses.TEMPLATES, 0.8)
    for name, notices in licenses.TEMPLATES.items():
        for notice in notices:
            assert [m[0] for m in index.matches(f"Some words before. {notice} And after it.")] == [name]
    changed = licenses.TEMPLATES["BSD-2-Clause"][1].replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "AUTHOR").replace("must retain", "have to retain")
    assert [m[0] for m in index.matches(changed)] == ["BSD-2-Clause"]


def test_licences_are_found_in_any_surroundings(spark):
    notice = licenses.TEMPLATES["MIT"][2]
    texts = [f"words before {notice.upper()} and words after", "of the to the in the", None, "Licensed under the Apache\nLicense, Version 2.0. Licensed under CC BY-NC 4.0."]
    rows = licenses.with_licenses(frame(spark, *texts)).collect()
    named = [[m.license for m in r[-1]] for r in rows]
    assert named == [["MIT"], [], [], ["Apache-2.0", "CC-BY-NC-4.0"]]
    match = rows[0][-1][0]
    assert texts[0][match.start : match.end].lower().startswith("permission is hereby") and match.dice == 1.0


def test_every_letter_is_scored_and_gapped_words_are_joined():
    for text in ("i d i o t", "so i_d_i_o_t!", "an id1iot", "river,stone,garden,window,paper,idiot", "I - D - I - O - T"):
        assert "idiot" in toxicity.words_of(text)
    long = "".join(chr(0x4E00 + i) for i in range(100))
    windows = toxicity.words_of(long)
    assert max(map(len, windows)) == toxicity.LONGEST_WORD
    assert all(any(long[i : i + 15] in w for w in windows) for i in range(86))


def test_toxicity_on_texts_that_training_did_not_see(spark):
    # Invented insults stand in for real ones; the model learns them from labels alone.
    filler = ["river", "stone", "garden", "window", "paper", "yellow", "morning", "singer", "table", "forest"]
    pick = np.random.default_rng(1)
    text = lambda extra: " ".join([*pick.choice(filler, 8), extra, *pick.choice(filler, 4)])
    bad, fine = ["blorgface", "zunkwit"], ["meadow", "lantern"]
    model = toxicity.fit([text(w) for w in (bad + fine) * 40], [1, 1, 0, 0] * 40)
    df = frame(spark, text("blorgface"), text("zunk-wit"), text("zunnkwit"), text("lantern"), "", None)
    scores = [r[-1] for r in toxicity.with_toxicity(df, model).collect()]
    assert min(scores[:3]) >= 0.5 > max(scores[3:])
    assert toxicity.fit(["a b"], [0]).probability([0.0])[0] < 0.5


TEXTS = ["  two  spaces", "   ", "a\n\n  b", "x" * 300, "漢字 漢字  漢", "🙂 é\t\ttab", " " * 40 + "end", "\n", "", None, "getElementById(internationalization) " * 5]


def test_pieces_equal_the_model_and_decode_to_the_text(spark):
    model_file = pieces.default_model()
    model = SentencePieceProcessor(model_file=model_file)
    texts = [*TEXTS, GOOD, GOOD]
    encoded = pieces.with_decoded(pieces.encode_texts(frame(spark, *texts), model_file), model_file)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [list(rows[i].pieces) for i in range(len(texts))] == [model.encode(t or "") for t in texts]
    assert [rows[i].decoded for i in range(len(texts))] == [t or "" for t in texts]


def test_a_character_for_spaces_is_required(tmp_path):
    with pytest.raises(Exception):
        pieces.Pieces(str(tmp_path / "missing.model"))


def test_secrets_right_after_a_sign_and_without_digits():
    # Made-up credentials.
    for text in ("api_key=a1B2c3D4e5F6g7H8i9J0k1", "password=hunter2hunter2hunter2", "token: SomeLongPhraseWithoutDigits"):
        value = text.replace(": ", "=").partition("=")[2]
        assert [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "secret"] == [value]
    assert not pii.find_spans("the secret donaudampfschifffahrtsgesellschaft")


def test_boilerplate_is_a_line_of_stock_phrases():
    fault = lambda line: quality.line_fault(line.encode(), line.encode().split())
    for line in ("He asked them to read more books about rivers this year.", "They sign up in spring and share this field with us.", "Sharing is what the village does."):
        assert fault(line) is None
    for line in ("© 2024 All rights reserved", "Click here to read more", "Diese Website verwendet Cookies.", "Tous droits réservés", "Política de privacidad"):
        assert fault(line) == "boilerplate"
