"""Templates for common license declarations."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and its ``label``. A match is rejected if any ``unless`` word is nearby."""

    label: str
    text: str
    unless: str = ""


# Short declarations whose exact match positions are also reported.
PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# The names, identifiers and standard notices of widely used licenses.
NOTICES = (
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted""",
    ),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License, version 2",
        unless="Lesser Library Affero 3",
    ),
    LicenseTemplate(
        "gpl-3", "GNU General Public License, version 3", unless="Lesser Affero"
    ),
    LicenseTemplate(
        "gpl",
        """you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""",
        unless="Lesser Library Affero",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate("cc-by", "CC BY 4.0", unless="NC ND SA"),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution License",
        unless="NonCommercial Commercial NoDerivatives NoDerivs ShareAlike Alike",
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", unless="NC"),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", unless="NonCommercial"
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
