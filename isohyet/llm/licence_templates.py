"""Notice templates used by the licence scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice with required key phrases in [brackets]. Other words add to its score."""

    name: str
    label: str
    text: str


# Phrases that identify a licence anywhere in a text.
MENTION_TEMPLATES = (
    Template("mit-mention", "mit", "[under the MIT License]"),
    Template("apache-2-mention", "apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc-mention", "cc-by-nc", "[CC BY-NC]"),
)

# The opening words of common licences, and the usual ways to refer to them.
NOTICE_TEMPLATES = (
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to [deal in the Software "
        "without restriction]",
    ),
    Template("mit-tag", "mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache-2-tag", "apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software [for any purpose with "
        "or without fee] is hereby granted",
    ),
    Template(
        "gpl-2-mention", "gpl-2", "under the [GNU General Public License, version 2]"
    ),
    Template(
        "gpl-3-mention", "gpl-3", "under the [GNU General Public License, version 3]"
    ),
    Template(
        "gpl-2-notice",
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public "
        "License] as published by the Free Software Foundation; either [version 2] of the License",
    ),
    Template(
        "gpl-3-notice",
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public "
        "License] as published by the Free Software Foundation, either [version 3] of the License",
    ),
    Template(
        "lgpl-mention",
        "lgpl",
        "under the terms of the [GNU Lesser General Public License]",
    ),
    Template(
        "agpl-mention",
        "agpl",
        "under the terms of the [GNU Affero General Public License]",
    ),
    Template(
        "mpl-2-notice",
        "mpl-2",
        "subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template("cc-by-mention", "cc-by", "under [CC BY 4.0]"),
    Template("cc-by-sa-mention", "cc-by-sa", "under [CC BY-SA]"),
    Template(
        "cc-by-sa-name", "cc-by-sa", "[Creative Commons Attribution-ShareAlike] License"
    ),
    Template(
        "cc-by-nc-name",
        "cc-by-nc",
        "[Creative Commons Attribution-NonCommercial] License",
    ),
    Template("cc0-name", "cc0", "[CC0 1.0] Universal"),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("reserved-rights", "all-rights-reserved", "[All rights reserved]"),
)
