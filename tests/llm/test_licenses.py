import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hingeworks.llm.licenses import scan_licenses
from hingeworks.llm.templates import Automaton, tokenize_words
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, create_texts_df
from tests.support import get_executed_plan

# Maps each template fragment to a regex that matches the same word sequences.
TEMPLATE_FRAGMENT_PATTERNS = {
    " a ": "a",
    " b ": "b",
    "<<beginOptional>>b c<<endOptional>>": "(bc)?",
    "<<beginOptional>>a <<beginOptional>>c<<endOptional>><<endOptional>>": "(ac?)?",
    '<<var;name="x";match="a|b c">>': "(a|bc)",
    '<<var;name="x";original="y";match=".{1,2}">>': ".{1,2}",
    '<<var;name="x";match=".*">>': ".*",
    '<<var;name="x";match=".+">>': ".+",
}

# The copyright holder is fictitious.
BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * - Redistributions of source code must retain the above copyright notice, this list of
 *   conditions and the following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of
 *   conditions and the following disclaimer in the documentation and/or other materials provided
 *   with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS LTD ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES,
 * INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
 * PARTICULAR PURPOSE ARE DISCLAIMED."""
ENDORSEMENT = """Neither the name of Example Widgets nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written
permission."""

NOTICES = {
    BSD.format(""): ["bsd-2-clause"],
    BSD.format(ENDORSEMENT): ["bsd-3-clause"],
    BSD.format("Commercial use is forbidden."): [],
    BSD.format("").replace("are permitted", "are not permitted"): [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "released under the GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 License": [
        "cc-by-sa-4.0"
    ],
    "ALL RIGHTS\nRESERVED. Released under the MIT License.": [
        "all-rights-reserved",
        "mit",
    ],
    "We discussed the MIT license and all the rights reserved.": [],
}


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(list(TEMPLATE_FRAGMENT_PATTERNS)), max_size=4),
    st.text("abc", max_size=12),
)
def test_automaton_matches_equivalent_regex(fragments, text):
    automaton = Automaton(f"a {''.join(fragments)} c")
    pattern = re.compile(f"a{''.join(map(TEMPLATE_FRAGMENT_PATTERNS.get, fragments))}c")
    expected = {}
    for end in range(len(text) + 1):
        if starts := [
            start for start in range(end) if pattern.fullmatch(text, start, end)
        ]:
            expected[min(starts)] = end
    words = tokenize_words(" ".join(text).encode())
    assert automaton.find(words) == sorted(expected.items())
    assert not expected or automaton.mandatory <= set(words)


@given(st.text())
def test_tokenize_words_extracts_alphanumeric_and_non_ascii_runs(text):
    lowercased = text.encode().lower().decode()
    expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    assert [word.decode() for word in tokenize_words(text.encode())] == expected


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<what>>",
        'a <<var;match="[0-9]+">> b',
    ],
)
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_notices_match_only_with_required_wording(spark):
    rows = collect_sorted_by_id(scan_licenses(create_texts_df(spark, NOTICES)))
    assert [[notice.label for notice in row.notices] for row in rows] == list(
        NOTICES.values()
    )
    assert rows[0].coverage == 1 and rows[2].coverage == 0
    assert [tuple(mention) for mention in rows[-1].mentions] == [("mit", 3, 5)]


def test_handles_edge_case_texts_long_texts_and_column_name_collisions(spark):
    long_text = (
        "cc cc by cc by " + "filler " * 200_000 + "Released under the MIT License"
    )
    scanned_df = scan_licenses(
        create_texts_df(spark, [*EDGE_CASE_TEXTS, long_text]).selectExpr(
            "*", "1 AS notices"
        )
    )
    *edge_case_rows, long_text_row = collect_sorted_by_id(scanned_df)
    assert all(
        (row.mentions, row.notices, row.coverage) == ([], [], 0)
        for row in edge_case_rows
    )
    assert [row.n_words for row in edge_case_rows[:5]] == [0, 0, 0, 1, 2]
    assert [mention.start for mention in long_text_row.mentions] == [1, 3, 200_008]
    assert (
        long_text_row.coverage == 9 / 200_010
        and "Exchange" not in get_executed_plan(scanned_df)
    )
    assert scan_licenses(create_texts_df(spark, [])).collect() == []
