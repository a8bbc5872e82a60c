"""License detection with ordered signature rules.

A rule is a regular expression over a text's lower-case words, a label and a
priority.  Licenses are known by SPDX identifiers, by sentences of their own
texts and headers, by their names, and by short forms such as "MIT" where a
statement like "licensed under" comes first.  Texts without a trigger word are not
scanned, and a rule runs only where its own keyword occurs.  Where detections overlap, one that lies
inside another of the same or better priority is dropped, so "GNU Lesser
General Public License" is not also reported as GPL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that always count, by label.
BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# label, keyword, name: how each license is written once marks have become blanks.
LICENSES = (
    ("afl-3.0", "academic free", "academic free license( v| version)?( 3)?( 0)?"),
    ("agpl-3.0", "affero", "(gnu )?affero general public license( v| version)?( 3)?( 0)?"),
    ("apache-1.1", "apache", "apache( software)? license( v| version)? 1 1"),
    ("apache-2.0", "apache", "apache( software)?( license)?( v| version)? ?2( 0)?( license)?"),
    ("artistic-2.0", "artistic", "artistic license( v| version)?( 2)?( 0)?"),
    ("beerware", "beerware", "beerware( license)?"),
    ("blueoak-1.0", "blue oak", "blue oak model license( 1 0 0)?"),
    ("bsd-2-clause", "bsd", "(simplified bsd|bsd 2 clause|2 clause bsd|freebsd)( license)?"),
    ("bsd-3-clause", "bsd", "(new bsd|modified bsd|bsd 3 clause|3 clause bsd)( license)?"),
    ("bsd-4-clause", "bsd", "(original bsd|bsd 4 clause|4 clause bsd)( license)?"),
    ("bsl-1.0", "boost", "boost software license( v| version)?( 1)?( 0)?"),
    ("bsl-1.1", "business source", "business source license( v| version)?( 1)?( 1)?"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?"),
    ("cddl-1.0", "common development", "common development and distribution license( v| version)?( 1)?( 0)?"),
    ("cpl-1.0", "common public", "common public license( v| version)?( 1)?( 0)?"),
    ("ecl-2.0", "educational community", "educational community license( v| version)?( 2)?( 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license( v| version)? 1( 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license( v| version)? 2( 0)?"),
    ("eupl-1.2", "european union", "european union public licen[cs]e( v| version)?( 1)?( 2)?"),
    ("gfdl-1.3", "free documentation", "(gnu )?free documentation license( v| version)?( 1)?( 3)?"),
    ("gpl-1.0", "general public", "(gnu )?general public license( v| version)? ?1( 0)?"),
    ("gpl-2.0", "general public", "(gnu )?general public license( v| version)? ?2( 0)?"),
    ("gpl-3.0", "general public", "(gnu )?general public license( v| version)? ?3( 0)?"),
    ("gpl-2.0", "gpl", "(gnu )?gpl ?v?2( 0)?( only| or later)?"),
    ("gpl-3.0", "gpl", "(gnu )?gpl ?v?3( 0)?( only| or later)?"),
    ("hpnd", "historical permission", "historical permission notice and disclaimer"),
    ("isc", "isc", "isc license"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public license( v| version)? ?2( 1)?"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public license( v| version)? ?3( 0)?"),
    ("lgpl", "lesser", "(gnu )?lesser general public license"),
    ("lppl-1.3c", "latex", "latex project public license( v| version)?( 1 3c)?"),
    ("mit", "mit", "mit license"),
    ("mit-0", "mit", "mit no attribution( license)?"),
    ("mpl-1.1", "mozilla", "mozilla public license( v| version)? 1( 1)?"),
    ("mpl-2.0", "mozilla", "mozilla public license( v| version)? 2( 0)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa( open source)?( license)?"),
    ("odbl-1.0", "open database", "open database license( v| version)?( 1)?( 0)?"),
    ("ofl-1.1", "open font", "(sil )?open font license( v| version)?( 1)?( 1)?"),
    ("osl-3.0", "open software", "open software license( v| version)?( 3)?( 0)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("python-2.0", "python", "python( software foundation)? license( v| version)?( 2)?( 0)?"),
    ("sspl-1.0", "server side", "server side public license( v| version)?( 1)?( 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "universal permissive", "universal permissive license( v| version)?( 1)?( 0)?"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c software( notice and)? license"),
    ("wtfpl", "wtfpl", "wtfpl( v| version)?( 2)?"),
    ("zlib", "zlib", "zlib license"),
    ("zpl-2.1", "zope", "zope public license( v| version)?( 2)?( 1)?"),
    ("agpl-3.0", "agpl", "(gnu )?agpl ?(v|version )?3( 0)?( only| or later)?"),
    ("agpl", "agpl", "(gnu )?agpl licen[cs]ed?"),
    ("bsd", "bsd", "bsd( style| type)? licen[cs]ed?"),
    ("bsd", "berkeley", "berkeley software distribution license"),
    ("cc0-1.0", "creative commons zero", "creative commons zero( v| version)?( 1 0)?( universal)?"),
    ("epl-1.0", "epl", "epl ?(v|version )?1( 0)?"),
    ("epl-2.0", "epl", "epl ?(v|version )?2( 0)?"),
    ("gpl", "gpl", "(gnu )?gpl licen[cs]ed?"),
    ("gpl-2.0", "gpl", "(gnu )?gpl version 2( 0)?( only| or later)?"),
    ("gpl-3.0", "gpl", "(gnu )?gpl version 3( 0)?( only| or later)?"),
    ("isc", "internet systems", "internet (systems|software) consortium license"),
    ("lgpl-2.0", "library general", "(gnu )?library general public license( v| version)?( 2)?( 0)?"),
    ("lgpl-2.0", "lgpl", "(gnu )?lgpl ?(v|version )?2( 0)?( only| or later)?"),
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl ?(v|version )?2 1( only| or later)?"),
    ("lgpl-3.0", "lgpl", "(gnu )?lgpl ?(v|version )?3( 0)?( only| or later)?"),
    ("lgpl", "lgpl", "(gnu )?lgpl licen[cs]ed?"),
    ("mit", "expat", "expat license"),
    ("mit", "mit", "mit( x11| style| type)? licen[cs]ed?"),
    ("mpl-1.1", "mpl", "mpl ?(v|version )?1 1"),
    ("mpl-2.0", "mpl", "mpl ?(v|version )?2( 0)?"),
    ("x11", "x11", "x11 license"),
)

# label, keyword, short form: too short to stand for a license unless a statement comes first.
SHORT_FORMS = (
    ("agpl", "agpl", "(gnu )?agpl"),
    ("apache", "apache", "apache(?! (software|spark|hadoop|http|project|foundation))"),
    ("bsd", "bsd", "bsd(?! (unix|systems?))"),
    ("cddl", "cddl", "cddl"),
    ("epl", "epl", "epl"),
    ("gpl", "gpl", "(gnu )?gpl"),
    ("isc", "isc", "isc"),
    ("lgpl", "lgpl", "(gnu )?lgpl"),
    ("mit", "mit", "mit(?! (press|university|opencourseware|students?))"),
    ("mpl", "mpl", "mpl"),
    ("mpl", "mozilla", "mozilla public license"),
    ("ofl-1.1", "ofl", "(sil )?ofl"),
    ("zlib", "zlib", "zlib( libpng)?"),
)

# SPDX short identifiers; those of the GNU licenses may go on with "-only" or "-or-later".
SPDX = """
0BSD AAL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 AMPAS ANTLR-PD Apache-1.0 Apache-1.1 Apache-2.0 APL-1.0 APSL-1.0
APSL-1.1 APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BitTorrent-1.1 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause
BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause BSD-3-Clause-Attribution BSD-3-Clause-Clear BSD-3-Clause-LBNL
BSD-3-Clause-No-Nuclear-License BSD-4-Clause BSD-4-Clause-UC BSD-Source-Code BSL-1.0 BUSL-1.1 bzip2-1.0.6 CAL-1.0 CATOSL-1.1 CC0-1.0
CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C
CERN-OHL-1.2 CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 ClArtistic CNRI-Python CPAL-1.0 CPL-1.0 CUA-OPL-1.0 curl ECL-1.0 ECL-2.0
EFL-1.0 EFL-2.0 Elastic-2.0 Entessa EPL-1.0 EPL-2.0 EUDatagrid EUPL-1.0 EUPL-1.1 EUPL-1.2 Fair Frameworx-1.0 FSFAP FSFUL FSFULLR FTL
GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND HPND-sell-variant ICU IJG ImageMagick Info-ZIP Intel IPA IPL-1.0 ISC JasPer-2.0
JSON LGPL-2.0 LGPL-2.1 LGPL-3.0 Libpng libpng-2.0 libtiff LiLiQ-P-1.1 LiLiQ-R-1.1 Linux-OpenIB LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.2
LPPL-1.3a LPPL-1.3c MirOS MIT MIT-0 MIT-advertising MIT-CMU MIT-enna MIT-feh MIT-Modern-Variant Motosoto MPL-1.0 MPL-1.1 MPL-2.0
MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 Multics NASA-1.3 Naumen NCSA NGPL Nokia NPL-1.0 NPL-1.1 NPOSL-3.0
NTP OCLC-2.0 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OGL-UK-3.0 OGTSL OLDAP-2.8 OpenSSL OSET-PL-2.1 OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0
PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 RPL-1.1 RPL-1.5 RPSL-1.0 RSCPL Ruby Sendmail SGI-B-2.0 SimPL-2.0 SISSL
Sleepycat SMLNJ SPL-1.0 SSPL-1.0 TCL Unicode-DFS-2015 Unicode-DFS-2016 Unicode-3.0 Unlicense UPL-1.0 Vim VSL-1.0 W3C Watcom-1.0 WTFPL
X11 Xnet zlib Zlib-acknowledgement ZPL-2.0 ZPL-2.1
""".split()
EXCEPTIONS = "classpath exception 2 0|gcc exception [23] [01]|llvm exception|linux syscall note|bison exception 2 2|autoconf exception [23] 0|font exception 2 0|libtool exception|openjdk assembly exception 1 0"

# Creative Commons kinds: how the identifier and the name go on after "by" and "attribution".
CREATIVE_COMMONS = {
    "": "",
    "-nc": " non ?commercial",
    "-nc-nd": " non ?commercial no ?deriv(ative|ative work)?s",
    "-nc-sa": " non ?commercial share ?alike",
    "-nd": " no ?deriv(ative|ative work)?s",
    "-sa": " share ?alike",
}

_GRANT = "permission is hereby granted free of charge"
_MIT = f"{_GRANT} to any person obtaining a copy of this software and associated documentation files( the software)?"
_RIGHTS = "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"
_BSD = "redistribution and use in source and binary forms"
_BSD_CLAUSES = (
    f"{_BSD} with or without modification are permitted provided that the following conditions are met ([1a] )?redistributions of source code must retain the above"
    " copyright notice this list of conditions and the following disclaimer ([2b] )?redistributions in binary form must reproduce the above copyright notice this list"
    " of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"
)
_ISC = "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
_FSF = "as published by the free software foundation (either )?version"

# label, keyword, sentence of the license's text or of the header it asks for.  Texts that begin alike are told apart by the longer match.
SENTENCES = (
    ("0bsd", "with or without fee", f"{_ISC} the software is provided as is"),
    ("agpl-3.0", "affero", f"affero general public license {_FSF} 3"),
    ("apache-1.1", "end user documentation", f"{_BSD_CLAUSES} (3 )?the end user documentation included with the redistribution"),
    ("apache-2.0", "contributor license", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("beerware", "this stuff", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("bsd", "source and binary forms", f"{_BSD}( with or without modification)?( are permitted)?"),
    ("bsd-2-clause", "source and binary forms", f"{_BSD_CLAUSES} this software is provided"),
    ("bsd-3-clause", "source and binary forms", f"{_BSD_CLAUSES} ([3c] )?(neither )?the names? of ([^ ]+ ){{1,30}}?(may|must) (not )?be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", f"{_BSD_CLAUSES} ([3c] )?all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1.0", "person or organization", f"{_GRANT} to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc0-1.0", "associated a work", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0-1.0", "publicdomain zero", "creativecommons org publicdomain zero 1 0"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (v20|2 0)"),
    ("gfdl-1.3", "free documentation", "free documentation license version 1 3 or any later version published by the free software foundation"),
    ("gpl-2.0", "free software foundation", f"(gnu )?general public license {_FSF} 2"),
    ("gpl-3.0", "free software foundation", f"(gnu )?general public license {_FSF} 3"),
    ("gpl-2.0", "gnu org", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("hpnd", "without fee", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("isc", "with or without fee", _ISC),
    ("lgpl-2.0", "free software foundation", f"(gnu )?(library|lesser) general public license {_FSF} 2"),
    ("lgpl-2.1", "free software foundation", f"(gnu )?lesser general public license {_FSF} 2 1"),
    ("lgpl-3.0", "free software foundation", f"(gnu )?lesser general public license {_FSF} 3"),
    ("mit", "hereby granted", f"({_MIT}|{_GRANT})"),
    ("mit", "opensource org", "opensource org licenses? mit( license)?"),
    ("mit-0", "hereby granted", f"{_MIT} to deal in the software without restriction {_RIGHTS} the software is provided as is"),
    ("mpl-2.0", "mozilla org", "mozilla org mpl 2 0"),
    ("ncsa", "deal with the software", f"{_MIT} to deal with the software"),
    ("ofl-1.1", "font software", f"{_GRANT} to any person obtaining a copy of the font software"),
    ("postgresql", "written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", "you just do what the fuck you want to"),
    ("x11", "x consortium", "the name of the x consortium shall not be used in advertising or otherwise to promote the sale"),
    ("zlib", "held liable", "this software is provided as is without any express or implied warranty in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("zlib", "plainly marked", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
)

# How people state that a license holds; the words belong to the detection.
_UNDER = "(dual )?(licen[cs]ed|released|distributed|published|available|provided|redistributed) under"
_TERMS = "( the| an?)?( terms( and conditions)? of)?( the| an?)? "
STATED = f"({_UNDER}|subject to|governed by|covered by|according to){_TERMS}"
# Short forms are also names of other things, as in "according to MIT".
STATED_SHORT = f"{_UNDER}{_TERMS}"
# A text is scanned if it has one of these, in any case; every rule and base phrase needs one.
TRIGGER = (
    r"(?i)licen[cs]|gpl|cc[^a-z0-9]+by|cc0|creative[^a-z]*commons|apache|bsd|beerware|historical|attribution|ncsa|wtfpl|hereby[^a-z0-9]+granted"
    r"|source[^a-z0-9]+and[^a-z0-9]+binary|whatever[^a-z0-9]+you[^a-z0-9]+want|associated[^a-z0-9]+a[^a-z0-9]+work|unencumbered|what[^a-z0-9]+the[^a-z0-9]+fuck"
    r"|x[^a-z0-9]+consortium|held[^a-z0-9]+liable|plainly[^a-z0-9]+marked|mozilla[^a-z0-9]+org|eclipse[^a-z0-9]+org|(?<![a-z0-9])(?:mpl|epl)[^a-z0-9]*(?:v|version)?[^a-z0-9]*[12]"
    r"|under[^a-z0-9]+(?:(?:the|an?|terms|and|conditions|of|sil)[^a-z0-9]+){0,7}(?:cddl|epl|isc|mit|mpl|ofl|zlib)(?![a-z0-9])"
)
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spelled(identifier: str) -> str:
    """An SPDX identifier as words."""
    words = "".join(c if c.isalnum() else " " for c in identifier.lower())
    return words + "( only| or later)?" if words.startswith(("gpl", "lgpl", "agpl", "gfdl")) else words


def _identifiers() -> list[str]:
    return [*SPDX, *[f"CC-BY{kind}-{version}" for kind in CREATIVE_COMMONS for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]]


def spdx_rules() -> list[tuple[int, str, str, str]]:
    """Rules for SPDX identifiers, for text that holds nothing but SPDX statements."""
    return [(1, f" {_spelled(i).split('(')[0]}", f"(?<= )(?:spdx license identifier )?{_spelled(i)}(?= )", i.lower()) for i in _identifiers()]


def _spdx_statements(text: Column) -> Column:
    """``text`` with blanks in place of all that is not an SPDX statement such as "MIT OR Apache-2.0"."""
    known = "|".join(sorted(map(_spelled, _identifiers()), key=len, reverse=True))
    one = f"(?:{known}|licenseref(?: [^ ]+){{1,6}}?)(?: with (?:{EXCEPTIONS}))?"
    statement = f"(?<= )spdx license identifier (?:{one} (?:or|and) )*{one}(?= )"
    blanks = F.transform(F.split(text, statement), lambda gap: F.repeat(F.lit(" "), F.length(gap)))
    return F.array_join(F.zip_with(blanks, F.regexp_extract_all(text, F.lit(statement), F.lit(0)), lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit("")))), "")


def creative_commons_rules() -> list[tuple[int, str, str, str]]:
    """Rules for identifiers, names and addresses of the Creative Commons licenses."""
    rules = []
    for kind, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            words, number = kind.replace("-", " "), version.replace(".", " ")
            forms = f"cc by{words} {number}|creative commons attribution{name} {number}( international| unported| generic)?( public)?( license)?|creativecommons org licenses by{words} {number}"
            rules.append((3, f" {number} ", f"(?<= )(?:{STATED})?(?:{forms})(?= )", f"cc-by{kind}-{version}"))
    return rules


def text_rules() -> list[tuple[int, str, str, str]]:
    """Rules for sentences, names and stated short forms."""
    return [
        *[(2, keyword, f"(?<= ){sentence}(?= )", label) for label, keyword, sentence in SENTENCES],
        *[(3, keyword, f"(?<= )(?:{STATED})?(?:{name})(?= )", label) for label, keyword, name in LICENSES],
        *[(4, keyword, f"(?<= ){STATED_SHORT}(?:{name})(?= )", label) for label, keyword, name in SHORT_FORMS],
    ]


def signature_rules() -> list[tuple[int, str, str, str]]:
    """Priority (1 is best), keyword, pattern and label of every rule."""
    return [*spdx_rules(), *text_rules(), *creative_commons_rules()]


def _word_count(spaced: Column) -> Column:
    """Words of a piece that begins and ends with a blank."""
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1


def _found(clean: str, spdx: str) -> Column:
    """All rule matches in the column ``clean``, and in its SPDX statements: priority, label, start and end in characters."""
    text = F.col(clean)
    none = F.array().cast("array<struct<priority: int, label: string, start: int, end: int>>")
    stated = F.when(F.col(spdx).isNotNull(), _matches(F.col(spdx), spdx_rules()))
    commons = F.when(text.rlike("cc by|creative ?commons"), _matches(text, creative_commons_rules()))
    return F.concat(_matches(text, text_rules()), F.coalesce(stated, none), F.coalesce(commons, none))


def _matches(text: Column, signatures: list[tuple[int, str, str, str]]) -> Column:
    rules = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(k).alias("k"), F.lit(x).alias("x"), F.lit(n).alias("n")) for p, k, x, n in signatures])

    def matches(rule: Column) -> Column:
        hits = F.transform(F.regexp_extract_all(text, rule["x"], F.lit(0)), F.length)
        gaps = F.transform(F.split(text, rule["x"]), F.length)
        add = lambda total, n: total + n
        start = lambda i: F.aggregate(F.slice(gaps, F.lit(1), i + 1), F.lit(0), add) + F.aggregate(F.slice(hits, F.lit(1), i), F.lit(0), add)
        return F.transform(hits, lambda n, i: F.struct(rule["p"].alias("priority"), rule["n"].alias("label"), start(i).alias("start"), (start(i) + n).alias("end")))

    gated = F.filter(rules, lambda r: F.contains(text, r["k"]) & F.rlike(text, r["x"]))
    return F.flatten(F.transform(gated, matches))


def _outermost(found: Column) -> Column:
    """Detections without those inside another that is longer or, at equal length, comes first in priority and label."""

    def hidden(d: Column) -> Column:
        def covers(e: Column) -> Column:
            inside = (e["start"] <= d["start"]) & (e["end"] >= d["end"])
            longer = (e["end"] - e["start"]) > (d["end"] - d["start"])
            first = (e["priority"] < d["priority"]) | ((e["priority"] == d["priority"]) & (e["label"] < d["label"]))
            return inside & F.when(longer, e["priority"] <= d["priority"]).otherwise(first)

        return F.exists(found, covers)

    return F.filter(found, lambda d: ~hidden(d))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in every text.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (where the first and last of them start, from
    0), ``base_labels`` and ``labels`` (sorted, comma-joined), ``score`` (share of
    the words that belong to license statements) and ``detections``: label,
    priority, start and end in the text's words joined by blanks.

    A null text counts as empty: no words, no labels, score 0.  Repeated rows get
    equal results.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(F.col("_text"), _UPPER, _LOWER)
    clean = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, _GAP, " ")), F.lit(" "))
    base = "(?<= )(?:" + "|".join(BASE_PHRASES.values()) + ")(?= )"
    triggered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("_text")).select(
        "doc_id", F.regexp_count("_text", F.lit(_WORD)).cast("long").alias("n_words"), F.when(F.col("_text").rlike(TRIGGER), clean).alias("_clean")
    )
    spdx = F.when(F.contains(F.col("_clean"), F.lit("spdx license identifier")), _spdx_statements(F.col("_clean")))
    scanned = triggered.withColumn("_spdx", spdx).withColumns({"_gaps": F.split("_clean", base), "_hits": F.regexp_extract_all("_clean", F.lit(base), F.lit(0)), "_found": F.when(F.col("_clean").isNotNull(), _found("_clean", "_spdx"))})
    kept = scanned.withColumn("_kept", _outermost(F.col("_found")))
    n_base = F.coalesce(F.size("_hits").cast("long"), F.lit(0).cast("long"))
    last = F.col("n_words") - _word_count(F.element_at("_gaps", -1)) - F.size(F.split(F.element_at("_hits", -1), " "))
    base_labels = F.array_sort(F.filter(F.array(*[F.when(F.array_contains("_hits", p), F.lit(label)) for label, p in BASE_PHRASES.items()]), lambda x: x.isNotNull()))
    labels = F.array_sort(F.array_union("_base", F.coalesce(F.transform("_kept", lambda d: d["label"]), F.array().cast("array<string>"))))
    marked = F.aggregate(F.array_distinct(F.transform("_kept", lambda d: F.struct(d["start"], d["end"]))), F.lit(0), lambda n, d: n + F.size(F.split(F.substring(F.col("_clean"), d["start"] + 1, d["end"] - d["start"]), " ")))
    return kept.withColumn("n_base", F.when(F.col("_hits").isNull(), F.lit(0).cast("long")).otherwise(n_base)).withColumn("_base", F.when(F.col("n_base") > 0, base_labels).otherwise(F.array().cast("array<string>"))).select(
        "doc_id",
        "n_words",
        "n_base",
        F.when(F.col("n_base") > 0, _word_count(F.element_at("_gaps", 1))).cast("long").alias("first_word"),
        F.when(F.col("n_base") > 0, last).cast("long").alias("last_word"),
        F.array_join("_base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(marked / F.greatest(F.col("n_words"), F.lit(1)), F.lit(0.0))).alias("score"),
        F.col("_kept").alias("detections"),
    )
