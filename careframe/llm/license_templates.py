"""Text templates for license detection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A license label and its text. A ``min_similarity`` of 1 requires an exact phrase match."""

    label: str
    text: str
    min_similarity: float = 1.0


# The names of the four most common license families.
BASE_PHRASES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Additional license names, including variants that grant different permissions.
FURTHER_PHRASES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Standard license notices. These use fuzzy matching because copies often differ by a few words.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        0.7,
    ),
    *(
        Template(
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation",
            0.7,
        )
        for label, name in (
            ("agpl", "GNU Affero General Public License"),
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
        )
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        0.7,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        0.7,
    ),
)

# SPDX license identifiers without the version suffix, keyed by license family.
SPDX_FAMILIES = {
    "agpl": ("AGPL",),
    "apache": ("Apache",),
    "artistic": ("Artistic",),
    "bsd": ("0BSD", "BSD"),
    "bsl": ("BSL",),
    "cc0": ("CC0",),
    "cddl": ("CDDL",),
    "epl": ("EPL",),
    "eupl": ("EUPL",),
    "gfdl": ("GFDL",),
    "gpl": ("GPL",),
    "isc": ("ISC",),
    "lgpl": ("LGPL",),
    "mit": ("MIT",),
    "mpl": ("MPL",),
    "odbl": ("ODbL",),
    "unlicense": ("Unlicense",),
    "zlib": ("Zlib",),
}
SPDX_TAGS = tuple(
    Template(label, f"SPDX-License-Identifier: {identifier}")
    for label, identifiers in SPDX_FAMILIES.items()
    for identifier in identifiers
)

TEMPLATES = BASE_PHRASES + FURTHER_PHRASES + NOTICES + SPDX_TAGS

# Limit the total text size of a template table, because templates are broadcast.
MAX_TABLE_BYTES = 2 << 20


def load_templates(df: DataFrame, min_similarity: float = 0.7) -> tuple[Template, ...]:
    """Load templates, such as full licenses, from label and text columns, skipping nulls."""
    templates = df.select("label", "text").dropna().distinct()
    total_bytes = (
        templates.agg(F.sum(F.octet_length(F.concat("label", "text")))).first()[0] or 0
    )
    if total_bytes > MAX_TABLE_BYTES:
        raise ValueError(
            f"The templates have {total_bytes} bytes, but at most {MAX_TABLE_BYTES} fit"
        )
    return tuple(Template(*row, min_similarity) for row in sorted(templates.collect()))
