"""Licences of files: from their own headers, or from the licence file of the nearest directory above.

Whole texts, comments, paragraphs and lines that speak of a licence are compared
with licence texts, usual headers and short statements by the cosine of their
TF-IDF vectors. A file without a licence of its own has that of the nearest
ancestor directory in which a licence file names one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

from silbato.llm.columns import stored

NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "affero agpl agplv3", "3 v3 agplv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "apache", "2 v2"),
    "BSD-2-Clause": ("BSD 2-Clause License", "bsd", "2"),
    "BSD-3-Clause": ("BSD 3-Clause License", "bsd", "3"),
    "CC-BY-4.0": ("Creative Commons Attribution license, CC BY 4.0", "by attribution", "4"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial license, CC BY-NC 4.0", "nc noncommercial", "4"),
    "CC-BY-NC-ND-4.0": ("Creative Commons Attribution-NonCommercial-NoDerivatives license, CC BY-NC-ND 4.0",
                        "nc noncommercial", "nd noderivatives", "4"),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike license, CC BY-NC-SA 4.0",
                        "nc noncommercial", "sa sharealike", "4"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives license, CC BY-ND 4.0", "nd noderivatives", "4"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike license, CC BY-SA 4.0", "sa sharealike", "4"),
    "CC0-1.0": ("public domain under CC0 1.0", "cc0"),
    "GPL-2.0": ("GNU General Public License, version 2", "general gpl gplv2", "2 v2 gplv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "general gpl gplv3", "3 v3 gplv3"),
    "ISC": ("ISC License", "isc"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "lesser lgpl lgplv2", "2 v2 lgplv2", "1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "lesser lgpl lgplv3", "3 v3 lgplv3"),
    "MIT": ("MIT License", "mit"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "mozilla mpl", "2 v2"),
}
"""Each licence's name, and groups of words of which a header must hold one each: others may differ by that word alone."""

CUE = r"(?i)licen[cs]|copying|public domain|\bcc0|\bcc by|redistribut|permission"
LICENSE_FILE = r"(?i)^((un)?licen[cs]es?|copying)(-[a-z0-9+]+)*(-[0-9][0-9.]*)?(\.(md|txt|rst|html?|lesser|lib))?$"
MIN_COSINE = 0.55
MIN_FULL_COSINE = 0.9  # long English texts are alike by their common words


def _license_texts() -> dict[str, str]:
    """Full texts by licence. Those that differ from another in few passages are made from it."""
    texts = {path.stem: path.read_text() for path in (Path(__file__).parent / "license_texts").glob("*.txt")}
    affero = re.sub(r"(?i)GNU\s+General", "GNU Affero General", texts["GPL-3.0"])
    alike = texts["CC-BY-SA-4.0"]
    return texts | {
        "AGPL-3.0": affero + """
            Notwithstanding any other provision of this License, if you modify the Program, your modified version must
            prominently offer all users interacting with it remotely through a computer network an opportunity to
            receive the Corresponding Source of your version from a network server at no charge.""",
        "CC-BY-4.0": re.sub(r"(?i)-?ShareAlike|BY-SA", " ", alike)} | {
        f"CC-BY-{short}-4.0": re.sub("(?i)ShareAlike", long, alike) for short, long in (
            ("NC", "NonCommercial"), ("ND", "NoDerivatives"), ("NC-SA", "NonCommercial-ShareAlike"),
            ("NC-ND", "NonCommercial-NoDerivatives"))}


def _headers(license: str, name: str) -> list[str]:
    """How the licence is usually stated in a file."""
    short = license.replace("CC-BY", "CC BY").removesuffix("-Clause")
    out = [f"Licensed under the {name}.", f"This work is licensed under the {name}.", f"Released under the {name}.",
           f"This work is subject to the {name}.", f"Dedicated to the {name}.", name, f"Licensed under {short}.",
           f"License: {short}", f"SPDX-License-Identifier: {license}", f"SPDX-License-Identifier: {license}-or-later"]
    if "GPL" in license:
        gnu, version = name.split(", version ")
        terms = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {gnu} as "
                 f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
                 "any later version.")
        out += [f"License: {license.partition('-')[0]}v{version}", terms, terms + f"""
            This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
            implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {gnu} for more details. You
            should have received a copy of the {gnu} along with this program. If not, see <https://www.gnu.org/licenses/>."""]
    if license == "Apache-2.0":
        out.append("""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
            compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
            Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
            on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
            the specific language governing permissions and limitations under the License.""")
    if license == "MPL-2.0":
        out.append("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
            was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""")
    return out


def license_templates() -> list[tuple[str, str, bool]]:
    """Headers and full texts as (licence, text, whether it is a full text)."""
    return ([(license, text, False) for license, (name, *_) in NAMES.items() for text in _headers(license, name)]
            + [(license, text, True) for license, text in sorted(_license_texts().items())])


def _terms(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def template_vectors(templates: list[tuple[str, str, bool]]) -> tuple[list[tuple], dict[str, float], float]:
    """Unit vectors of the templates, the terms' idf, and that of any other term.

    A vector's rows are (template, license, full_text, needs, term, weight, meets),
    where `needs` has a bit for each group of words that a passage must hold
    one of, and `meets` those of the term. Full texts need no name.
    """
    counts = [Counter(_terms(text)) for _, text, _ in templates]
    held = Counter(term for own in counts for term in own)
    idf = {term: math.log((1 + len(counts)) / (1 + n)) + 1 for term, n in held.items()}
    rows = []
    for i, ((name, _, full), own) in enumerate(zip(templates, counts)):
        norm = math.sqrt(sum((n * idf[term]) ** 2 for term, n in own.items()))
        groups = [] if full else [set(words.split()) for words in NAMES[name][1:]]
        rows += [(i, name, full, (1 << len(groups)) - 1, term, n * idf[term] / norm,
                  sum(1 << g for g, words in enumerate(groups) if term in words)) for term, n in own.items()]
    return rows, idf, math.log(1 + len(counts)) + 1


def directory(path: Column) -> Column:
    """The path's directory; empty for files at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def own_licenses(files: DataFrame) -> DataFrame:
    """Columns path, license and cosine for files (path, text) with a passage close enough to a template.

    Full licence texts come before headers. Of several passages the closest
    counts, of equally close ones the licence that comes first by name.
    """
    spark = files.sparkSession
    rows, idf, other = template_vectors(license_templates())
    vectors = spark.createDataFrame(rows, "template int, license string, full_text boolean, needs int, term string, "
                                          "weight double, meets int")
    weights = spark.createDataFrame(list(idf.items()), "term string, idf double")
    parts = F.concat(F.array("text"), F.regexp_extract_all("text", F.lit(r"(?s)/\*.*?\*/"), F.lit(0)),
                     F.split("text", r"\n[ \t\r]*\n"), F.split("text", "\n"))
    passages = stored(files.where(F.col("text").rlike(CUE)).select("path", F.explode(F.array_distinct(
        F.filter(parts, lambda part: part.rlike(CUE)))).alias("passage")), "passages")
    # Each passage is shuffled once, as text: all groups and joins below lie within one.
    terms = (passages.withColumn("id", F.xxhash64("passage")).repartition("path", "id")
             .select("path", F.col("id").alias("passage"),
                     F.explode(F.regexp_extract_all(F.lower("passage"), F.lit("[a-z0-9]+"), F.lit(0))).alias("term"))
             .groupBy("path", "passage", "term").agg(F.count("*").alias("n"))
             .join(F.broadcast(weights), "term", "left")
             .withColumn("value", F.col("n") * F.coalesce("idf", F.lit(other))))
    # Sum up per passage the norm and its products with every template that shares a term.
    norms = terms.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    products = (terms.join(F.broadcast(vectors), "term").groupBy("path", "passage", "template", "license", "full_text", "needs")
                .agg(F.sum(F.col("value") * F.col("weight")).alias("product"), F.bit_or("meets").alias("met"))
                .where("met = needs"))
    close = products.join(norms, ["path", "passage"]).withColumn("cosine", F.round(F.col("product") / F.col("norm"), 6))
    best = F.min(F.struct((~F.col("full_text")).alias("short"), (-F.col("cosine")).alias("minus"), "license"))
    return (close.where(F.col("cosine") >= F.when(F.col("full_text"), MIN_FULL_COSINE).otherwise(MIN_COSINE))
            .groupBy("path").agg(best.alias("best")).select("path", "best.license", (-F.col("best.minus")).alias("cosine")))


def scan_licenses(files: DataFrame) -> DataFrame:
    """One row per file (path, text): path, license, cosine, from_path and found_by.

    `found_by` is `header` for a licence in the file itself, `directory` for one
    inherited from the licence file `from_path`, else null, as is the licence.
    Null and empty texts have no header and inherit. Rows with a null path have no
    licence. Rows of one path are one file, which has the closest licence in any of them.
    """
    own = own_licenses(files.select("path", "text"))
    by_directory = (own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE))
                    .groupBy(directory(F.col("path")).alias("above"))
                    .agg(F.min(F.struct((-F.col("cosine")).alias("minus"), "license", "path")).alias("found")))
    directories = files.select(directory(F.col("path")).alias("directory")).where("directory is not null").distinct()
    parts = F.split("directory", "/")
    ancestors = directories.select("directory", F.explode(F.concat(
        F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))))
        .alias("above"))
    inherited = (ancestors.join(by_directory, "above").groupBy("directory")
                 .agg(F.max_by("found", F.length("above")).alias("found")))
    return (files.select("path", directory(F.col("path")).alias("directory"))
            .join(own, "path", "left").join(inherited, "directory", "left")
            .select("path", F.coalesce("license", "found.license").alias("license"),
                    F.coalesce("cosine", -F.col("found.minus")).alias("cosine"),
                    F.when(F.col("license").isNull(), F.col("found.path")).alias("from_path"),
                    F.when(F.col("license").isNotNull(), "header").when(F.col("found").isNotNull(), "directory").alias("found_by")))
