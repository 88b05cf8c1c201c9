"""Templates for the licence scan. `{{...}}` marks a phrase that is required for a match."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the licence `label`. A `mention` names it; a `notice` grants it."""

    label: str
    kind: str
    text: str


MENTION, NOTICE = "mention", "notice"

MENTIONS = (
    Template("mit", MENTION, "{{MIT License}}"),
    Template("apache", MENTION, "{{Apache License}}"),
    Template("gpl", MENTION, "{{General Public License}}"),
)

# The name and version of each GNU licence.
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}
# The conditions of each Creative Commons licence, spelt out.
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# The standard wording of other common licences.
_NOTICE_TEXTS = (
    ("apache-2.0", "Licensed under the {{Apache License, Version 2.0}}"),
    (
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), {{to deal in the Software '
        "without restriction}}, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification, "
        "{{are permitted}} provided that the following conditions are met",
    ),
    (
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee is hereby granted}}, provided that the above copyright notice and "
        "this permission notice appear in all copies",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License}}, "
        "v. {{2.0}}",
    ),
    (
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
    ("cc0-1.0", "{{CC0 1.0}} Universal"),
)


def _mark_required(phrase: str) -> str:
    return "{{" + phrase + "}}"


def _build_notices() -> list[tuple[str, str]]:
    notices = list(_NOTICE_TEXTS)
    for label, (title, version_number) in _GNU_LICENSES.items():
        name, version = _mark_required(title), _mark_required(
            f"version {version_number}"
        )
        fsf_clause = f"as published by the Free Software Foundation, either {version} of the License"
        notices += [
            (label, f"the {name}, {version}"),
            (label, f"the {name} {fsf_clause}"),
        ]
    for code, conditions in _CREATIVE_COMMONS_LICENSES.items():
        names = (f"{code} 4.0", f"Creative Commons {conditions} 4.0")
        notices += [(f"{code}-4.0", _mark_required(name)) for name in names]
    return notices


TEMPLATES = (
    *MENTIONS,
    *(Template(label, NOTICE, text) for label, text in _build_notices()),
)
