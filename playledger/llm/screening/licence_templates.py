"""Text templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """The text of a licence notice and the phrases that a passage must contain to match it.

    A template without ``mandatory`` phrases is a key phrase, which must match word for word.
    """

    label: str
    wording: str
    mandatory: tuple[str, ...] = ()


# Phrases that identify a licence family regardless of context.
KEY_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# The names of common public licences, and the opening words of their standard notices.
NOTICES = (
    Template("agpl", "GNU Affero General Public License", ("affero general public",)),
    Template("apache-2.0", "Apache License, Version 2.0", ("apache license", "2.0")),
    Template(
        "apache-2.0", "SPDX-License-Identifier: Apache-2.0", ("identifier apache-2.0",)
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template("bsd", "BSD License", ("bsd", "license")),
    Template(
        "bsl-1.0", "Boost Software License, Version 1.0", ("boost software license",)
    ),
    Template(
        "cc-by", "Creative Commons Attribution", ("creative commons attribution",)
    ),
    Template("cc-by-nc", "CC BY-NC", ("cc by-nc",)),
    Template(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", ("noncommercial",)
    ),
    Template("cc-by-nd", "CC BY-ND", ("cc by-nd",)),
    Template(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", ("noderivatives",)
    ),
    Template("cc-by-sa", "CC BY-SA", ("cc by-sa",)),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", ("sharealike",)),
    Template("cc0-1.0", "CC0 1.0 Universal", ("cc0 1.0",)),
    Template("epl", "Eclipse Public License", ("eclipse public license",)),
    *(
        Template(
            f"gpl-{version}.0",
            wording,
            ("gnu general public license", f"version {version}"),
        )
        for version in (2, 3)
        for wording in (
            f"GNU General Public License, version {version}",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            f"License as published by the Free Software Foundation, either version {version}",
        )
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    Template("lgpl", "GNU Lesser General Public License", ("lesser general public",)),
    Template("mit", "MIT License", ("mit license",)),
    Template("mit", "SPDX-License-Identifier: MIT", ("identifier mit",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0", "Mozilla Public License, v. 2.0", ("mozilla public license", "2.0")
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES
