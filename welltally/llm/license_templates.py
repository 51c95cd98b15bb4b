"""Default templates for license scanning: common license notices and standard header text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each SPDX identifier to the names used for it in license notices.
LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0",),
}
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# Standard headers that the licenses ask authors to put at the top of a file.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under
the terms of the GNU {} License as published by the Free Software Foundation,
either version {} of the License, or (at your option) any later version."""
BSD_HEADER = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
LICENSE_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under
the License.""",
    "BSD-2-Clause": BSD_HEADER,
    "BSD-3-Clause": BSD_HEADER + BSD_THIRD_CLAUSE,
    "GPL-2.0": GNU_HEADER.format("General Public", 2),
    "GPL-3.0": GNU_HEADER.format("General Public", 3),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the default templates as (``license``, ``text``) rows; a license can have several."""
    rows = list(LICENSE_HEADERS.items())
    for spdx_id, names in LICENSE_NAMES.items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        rows += [
            (spdx_id, template.format(name))
            for name in names
            for template in NOTICE_TEMPLATES
        ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=["license", "text"]))
