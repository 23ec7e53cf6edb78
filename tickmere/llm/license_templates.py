"""Default notice templates for license scanning."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice and the fraction of its distinct words that a text block must contain to match.

    A ``verbatim`` template matches only its exact word sequence.
    """

    label: str
    text: str
    threshold: float = 0.8
    verbatim: bool = False


# Standard names of the four most common licenses.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License", 1.0, verbatim=True),
    Template("apache", "Apache License", 1.0, verbatim=True),
    Template("cc-by", "CC BY", 1.0, verbatim=True),
    Template("mit", "MIT License", 1.0, verbatim=True),
)

# The opening words of each license's standard notice, and short forms in common use.
NOTICE_TEMPLATES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.9,
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    Template("lgpl", "GNU Lesser General Public License", 1.0),
    Template("agpl", "GNU Affero General Public License", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc0", "CC0 1.0 Universal", 1.0),
    Template("all-rights-reserved", "All rights reserved", 1.0),
)
