"""Default licence templates used for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard text of a licence notice, with required key phrases in ``{braces}``.

    A match needs every key phrase word for word and at least a ``min_score`` fraction of all words.
    """

    label: str
    wording: str
    min_score: float = 0.7


# Short phrases that identify a licence family regardless of context.
MENTION_TEMPLATES = (
    LicenseTemplate("cc-by", "{CC BY}"),
    LicenseTemplate("gpl", "{General Public License}"),
    LicenseTemplate("reserved", "{All rights reserved}"),
)

# The names and standard notices of common licences.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl", "{GNU Affero General Public License}"),
    LicenseTemplate("apache-2.0", "{Apache License, Version 2.0}"),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("gpl-2.0", "{GNU General Public License, version 2}"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the "
        "Free Software Foundation; either {version 2} of the License",
    ),
    LicenseTemplate("gpl-3.0", "{GNU General Public License, version 3}"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the "
        "Free Software Foundation, either {version 3} of the License",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or {distribute this software for any purpose} "
        "with or without fee {is hereby granted}",
    ),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("mit", "{MIT License}"),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), {to deal in the Software} '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}", 0.4
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)

TEMPLATES = MENTION_TEMPLATES + NOTICE_TEMPLATES
