"""Labelled templates for the standard text of common public licenses and their notices."""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


def _wildcard(name: str, max_words: int) -> str:
    return f'<<var;name="{name}";match=".{{1,{max_words}}}">>'


# Phrases that only mention a license family, as opposed to full notices.
BASE_PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_VERSION = _optional(_one_of("version", "v"))
_LICENSE = _one_of("license", "licence")
_GRANT_PREAMBLE = f"""
    {_optional(f"This {_one_of('work', 'program', 'software', 'file', 'library', 'project')} is")}
    {_one_of("licensed", "released", "distributed", "published", "available")}
    under {_optional("the terms of")} {_optional(_one_of("the", "a"))}"""

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_wildcard("files", 8)} (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
    do so, subject to the following conditions: The above copyright notice and this permission
    notice {_optional("(including the next paragraph)")} shall be included in all copies or
    substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
    KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
    FITNESS FOR A PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO
    EVENT SHALL {_wildcard("holders", 12)} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
    IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""
    Permission to use, copy, modify, {_one_of("and/or", "and")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and
    this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
    {_wildcard("holders", 12)} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_optional("1.")} Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_ENDORSEMENT = f"""
    {_optional("3.")} Neither the name of {_wildcard("holder", 12)} nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_wildcard("holders", 12)} "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_APACHE = f"""
    {_GRANT_PREAMBLE} Apache {_optional(_LICENSE)} {_VERSION} 2.0
    {_optional('(the "License");')}
    {_optional("you may not use this file except in compliance with the License.")}"""

_MOZILLA = f"""
    This Source Code Form is subject to the terms of the Mozilla Public License, {_VERSION} 2.0."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_FAMILIES = {
    "gpl": ("", "2", "3"),
    "lgpl": ("Lesser", "2.1", "3"),
    "agpl": ("Affero", "3"),
}
_CC_TERMS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives|NoDerivs"}
_CC_VARIANTS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))


def _gnu_notices():
    for family, (qualifier, *versions) in _GNU_FAMILIES.items():
        name = f"GNU {qualifier} General Public {_LICENSE}"
        for version in versions:
            label = f"{family}-{float(version)}"
            yield label, f"{_GRANT_PREAMBLE} {name}, {_one_of(f'version {version}', f'v{version}')}"
            yield label, f"""
                is free software: you can redistribute it and/or modify it under the terms of
                the {name} as published by the Free Software Foundation, {_optional("either")}
                version {version} {_optional("of the License")}
                {_optional("or (at your option) any later version")}"""


def _creative_commons_notices():
    for variant in _CC_VARIANTS:
        expanded_terms = " ".join(_one_of(_CC_TERMS[term]) for term in variant)
        for version in ("3.0", "4.0"):
            label = "-".join(["cc-by", *variant, version])
            yield label, f"{_GRANT_PREAMBLE} {label}"
            yield label, f"{_GRANT_PREAMBLE} Creative Commons Attribution {expanded_terms} {version}"


TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2.0", _APACHE),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("isc", _ISC),
    ("mit", _MIT),
    ("mit", f"{_GRANT_PREAMBLE} MIT {_LICENSE}"),
    ("mpl-2.0", _MOZILLA),
    ("unlicense", _UNLICENSE),
    *_gnu_notices(),
    *_creative_commons_notices(),
)
