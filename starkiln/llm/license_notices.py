"""Default notices for license scanning."""

from typing import NamedTuple


class Notice(NamedTuple):
    """Notice text that declares the license ``label``. A match must contain all ``key_phrases`` verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short notices whose occurrences are counted in the scan summary.
BASE_NOTICES = (
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice("apache-2", "Apache License, Version 2", ("Apache License", "Version 2")),
    Notice("cc-by-nc", "CC BY-NC", ("BY-NC",)),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation, either version {} of the License"
)
_GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
)

# Labels that match their SPDX identifiers, ignoring case and a trailing ".0".
_SPDX_LABELS = (
    "mit",
    "apache-2",
    "bsd",
    "isc",
    "mpl-2",
    "unlicense",
    *(label for label, _, _ in _GNU_LICENSES),
)

# The standard header or opening text of each license, plus its common name variants.
NOTICES = (
    *BASE_NOTICES,
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    Notice(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    *(
        Notice(label, _GNU_NOTICE.format(name, v), (name, f"version {v}"))
        for label, name, v in _GNU_LICENSES
    ),
    *(
        Notice(label, f"{name}, version {v}", (name, f"version {v}"))
        for label, name, v in _GNU_LICENSES
    ),
    *(
        Notice(label, f"SPDX-License-Identifier: {label}", (label,))
        for label in _SPDX_LABELS
    ),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons Attribution 4.0"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc0", "CC0 1.0"),
    Notice("all-rights-reserved", "All rights reserved"),
)
