"""Test licence detection on held-out notices and hard negatives."""

import random
import re

import pytest

from casetally.llm.licence_texts import TEMPLATES
from casetally.llm.licences import find_licences, train_licence_model
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_prose
from tests.support import make_df, get_physical_plan

HELD_OUT_EXAMPLES = {
    "Our parser is released under the MIT licence, see the file COPYING.": "MIT",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");': "Apache",
    "All of the code is released under the BSD 2-Clause License.": "BSD",
    "The tool is available under the GNU General Public License, version 2.": "GPL",
    "Linking is fine: it comes under the GNU Lesser General Public License.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "These files fall under the Mozilla Public License, version 2.0.": "MPL",
    "Photo by the author, licensed under CC BY 2.0.": "CC-BY",
    "Map data licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 License.": "CC-BY-NC",
    "Copyright 2024 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Er kam mit dem Zug und mit viel Gepäck.": None,
    "The pilot lost her license and was released from duty.": None,
    "The general public may visit on Sundays, with all seats free.": None,
    "We upgraded Apache to version 2.4 last night.": None,
    "Licensed under the Riverside Museum License, Version 7.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{random_prose(rng, 2)} mit the {random_prose(rng, 1)}\nAll rights reserved."
        for _ in range(300)
    ]
    return train_licence_model(make_documents(spark, texts + EDGE_CASE_TEXTS))


def confirmed(spark, model, texts) -> dict:
    rows = find_licences(make_documents(spark, texts), model).collect()
    return {
        row.text: next((n.family for n in row.notices if n.confirmed), None)
        for row in rows
    }


def test_every_template_is_recognised(spark, model):
    expected_families = {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    assert confirmed(spark, model, expected_families) == expected_families


def test_classifies_held_out_notices_and_rejects_hard_negatives(spark, model):
    assert confirmed(spark, model, HELD_OUT_EXAMPLES) == HELD_OUT_EXAMPLES


def test_classifies_paragraphs_of_long_text_independently(spark, model):
    rng = random.Random(1)
    paragraphs = [
        "Released under the MIT License.",
        *(random_prose(rng, 3) for _ in range(3_000)),
    ]
    text = "\n".join(paragraphs) + "\n\n \nAll rights\nreserved."
    notices = find_licences(make_documents(spark, [text]), model).first().notices
    assert [(n.paragraph, n.family) for n in notices] == [
        (0, "MIT"),
        (3_001, "proprietary"),
    ]
    assert all(n.overlap == 1 and 0.5 < n.probability <= 1 for n in notices)


def test_edge_case_texts_have_no_notices_and_plan_has_no_udf_or_shuffle(spark, model):
    docs = make_df(
        spark, "text STRING, notices INT", [(text, 1) for text in EDGE_CASE_TEXTS * 2]
    )
    result_df = find_licences(docs, model)
    assert [row.notices for row in result_df.collect()] == [[]] * (
        2 * len(EDGE_CASE_TEXTS)
    )
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(result_df, "simple")
    )
