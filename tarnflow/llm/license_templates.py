"""Default notice templates for licence scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The `text` of a licence notice and the `label` assigned to its matches.

    If `key_phrases` are given, each must match exactly, while a few of the other words may be
    missing or changed. Otherwise, the entire text must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that indicate a licence family.
FAMILY_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Creative Commons licence codes mapped to the terms they abbreviate.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# GNU licence labels mapped to (name, version).
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "version 2"),
    "gpl-3.0": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
    "agpl-3.0": ("GNU Affero General Public License", "version 3"),
}

# Standard notices and opening grant clauses of common licences, labelled by SPDX id.
NOTICES = (
    *(
        Template(f"cc-{code.lower()}-{version}", f"{name} {version}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ),
    *(
        Template(label, text, (name, version))
        for label, (name, version) in _GNU_LICENSES.items()
        for text in (
            f"licensed under the {name}, {version}",
            f"you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either {version} of the License",
        )
    ),
    Template("cc0-1.0", "CC0 1.0"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template("mit", "released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice",
        ("with or without fee", "provided that"),
    ),
    Template(
        "bsd-2-clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
        ("endorse or promote",),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)

DEFAULT_TEMPLATES = (*FAMILY_PHRASES, *NOTICES)
