"""License detection templates: the names and standard notices of common public licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that assigns `label` to matches scoring at least `min_score` (1 means verbatim)."""

    label: str
    text: str
    min_score: float = 1.0
    is_base: bool = False


# Broad license families, whose occurrences are reported individually.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by", is_base=True),
    LicenseTemplate("gpl", "general public license", is_base=True),
    LicenseTemplate("reserved", "all rights reserved", is_base=True),
)

LICENSE_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "the MIT License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Opening words of each license's standard notice. Copies are often edited, so allow fuzzy matches.
LICENSE_NOTICES = tuple(
    LicenseTemplate(label, text, min_score=0.75)
    for label, text in {
        "apache-2.0": (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License."
        ),
        "bsd": (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"
        ),
        "gpl": (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"
        ),
        "isc": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"
        ),
        "mit": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction"
        ),
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }.items()
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)
