"""Phrases and text templates used to detect common licenses."""

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# For each label, its common short notices and the most distinctive excerpts of its standard text.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved."],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ],
    "cc-by": ["Licensed under CC BY", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal"],
    "gpl": [
        "Licensed under the GNU General Public License",
        "under the terms of the GNU General Public License",
    ],
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted""",
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
