"""Detection rules for licences and rights statements, listed in tie-breaking order.

A pattern is a regular expression over lower-case words joined by single spaces, without any ASCII
punctuation: "CC BY-NC 4.0" becomes ``cc by nc 4 0``. It matches whole words only, and ``\\S+``
matches any single word. Every match must contain at least one of the rule's keywords.
"""

from __future__ import annotations

from dataclasses import dataclass

# Priorities, lowest first: a bare abbreviation or phrase, a licence name, licence text, a negation.
MENTION, NAME, WORDING, DENIAL = 1, 2, 3, 4


@dataclass(frozen=True)
class Rule:
    """A detection rule. An unlabelled rule reports no licence and only suppresses other matches."""

    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    versioned: bool = False
    """Whether a version number following the pattern is included in the match."""
    base: bool = False
    """Whether its matches are counted, and their label reported, even when suppressed."""


def _build_rules(
    label: str | None, priority: int, keywords: str, *patterns: str
) -> list[Rule]:
    return [
        Rule(label, priority, tuple(keywords.split()), pattern) for pattern in patterns
    ]


def _mention_rules(label: str, keywords: str, *patterns: str) -> list[Rule]:
    return [
        Rule(label, MENTION, tuple(keywords.split()), p, versioned=True)
        for p in patterns
    ]


def _name_rules(label: str, keywords: str, *patterns: str) -> list[Rule]:
    return [
        Rule(label, NAME, tuple(keywords.split()), p, versioned=True) for p in patterns
    ]


def _wording_rules(label: str, keywords: str, *patterns: str) -> list[Rule]:
    return _build_rules(label, WORDING, keywords, *patterns)


_BASE = [
    Rule("cc-by", MENTION, ("cc",), "cc by", versioned=True, base=True),
    Rule(
        "gpl", NAME, ("license",), "general public license", versioned=True, base=True
    ),
    Rule("reserved", NAME, ("reserved",), "all rights reserved", base=True),
]

_ATTRIBUTION = "creative commons (attribution|by)"
_CC_LICENSE_URL = "creativecommons org licenses"
_NC = "(nc|non ?commercial)"
_SA = "(sa|share ?alike)"
_ND = "(nd|no ?deriv(s|atives|ative works))"

_CREATIVE_COMMONS = [
    *_name_rules("cc-by-nc-nd", "cc", "cc by (nc nd|nd nc)"),
    *_name_rules("cc-by-nc-nd", "commons", f"{_ATTRIBUTION} {_NC} {_ND}"),
    *_name_rules(
        "cc-by-nc-nd", "creativecommons", f"{_CC_LICENSE_URL} by (nc nd|nd nc)"
    ),
    *_name_rules(
        "cc-by-nc-nd", "namensnennung", r"namensnennung nicht ?kommerziell keine \S+"
    ),
    *_name_rules(
        "cc-by-nc-nd",
        "commerciale",
        "pas d utilisation commerciale pas de modification",
    ),
    *_name_rules(
        "cc-by-nc-nd", "nocomercial", "nocomercial (sinderivadas|sinobraderivada)"
    ),
    *_name_rules("cc-by-nc-sa", "cc", "cc by (nc sa|sa nc)"),
    *_name_rules("cc-by-nc-sa", "commons", f"{_ATTRIBUTION} {_NC} {_SA}"),
    *_name_rules("cc-by-nc-sa", "creativecommons", f"{_CC_LICENSE_URL} by nc sa"),
    *_name_rules(
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter",
    ),
    *_name_rules(
        "cc-by-nc-sa",
        "commerciale",
        "pas d utilisation commerciale partage dans les mêmes",
    ),
    *_name_rules("cc-by-nc-sa", "nocomercial", "nocomercial compartirigual"),
    *_name_rules("cc-by-nc", "cc", "cc by nc"),
    *_name_rules("cc-by-nc", "commons", f"{_ATTRIBUTION} {_NC}"),
    *_name_rules("cc-by-nc", "creativecommons", f"{_CC_LICENSE_URL} by nc"),
    *_name_rules(
        "cc-by-nc",
        "namensnennung",
        "(creative commons )?namensnennung nicht ?kommerziell",
    ),
    *_mention_rules(
        "cc-by-nc", "commerciale", "attribution pas d utilisation commerciale"
    ),
    *_mention_rules(
        "cc-by-nc", "nocomercial", "(atribución|reconocimiento) nocomercial"
    ),
    *_name_rules("cc-by-nd", "cc", "cc by nd"),
    *_name_rules("cc-by-nd", "commons", f"{_ATTRIBUTION} {_ND}"),
    *_name_rules("cc-by-nd", "creativecommons", f"{_CC_LICENSE_URL} by nd"),
    *_name_rules("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(en)?"),
    *_name_rules(
        "cc-by-nd", "sinderivadas", "(atribución|reconocimiento) sinderivadas"
    ),
    *_name_rules("cc-by-sa", "cc", "cc by sa"),
    *_name_rules("cc-by-sa", "commons", f"{_ATTRIBUTION} {_SA}"),
    *_name_rules("cc-by-sa", "creativecommons", f"{_CC_LICENSE_URL} by sa"),
    *_name_rules(
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    *_name_rules(
        "cc-by-sa", "partage", "(creative commons )?attribution partage dans les mêmes"
    ),
    *_name_rules(
        "cc-by-sa", "compartirigual", "(atribución|reconocimiento) compartirigual"
    ),
    *_name_rules("cc-by-sa", "compartilhaigual", "atribuição compartilhaigual"),
    *_name_rules("cc-by", "commons", _ATTRIBUTION),
    *_name_rules("cc-by", "creativecommons", f"{_CC_LICENSE_URL} by"),
    *_mention_rules(
        "cc-by", "commons", "creative commons (namensnennung|atribución|atribuição)"
    ),
    *_name_rules("cc0", "cc0", "cc0"),
    *_name_rules("cc0", "cc commons", "(cc|creative commons) zero"),
    *_name_rules("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    *_wording_rules(
        "cc0", "waived", "has waived all copyright and related or neighbou?ring rights"
    ),
    *_mention_rules(
        "cc",
        "commons",
        "creative commons( licen[cs]e)?",
        "licen(ce|cia) creative commons",
    ),
    *_build_rules("cc", MENTION, "reserved", "some rights reserved"),
]

_GNU = [
    *_name_rules("agpl", "affero", "(gnu )?affero (general public licen[cs]e|gpl)"),
    *_name_rules("agpl", "agpl", "gnu agpl", "gnu org licenses agpl"),
    *_mention_rules("agpl", "agpl agpl3 agplv3", "agpl(v?3)?"),
    *_wording_rules(
        "agpl", "remotely", "all users interacting with it remotely through a computer"
    ),
    *_name_rules("lgpl", "lesser", "(gnu )?lesser (general public licen[cs]e|gpl)"),
    *_name_rules("lgpl", "lesser", "lesser gnu (general )?public licen[cs]e"),
    *_name_rules("lgpl", "gnu", "gnu library general public licen[cs]e"),
    *_name_rules(
        "lgpl", "lgpl", "gnu lgpl", "gnu org (licenses|copyleft)( old licenses)? lgpl"
    ),
    *_mention_rules("lgpl", "lgpl lgpl2 lgpl3 lgplv2 lgplv3", "lgpl(v?2( 1)?|v?3)?"),
    *_name_rules("gpl", "gnu", "gnu (general )?public licen[cs]e", "gnu gpl"),
    *_name_rules("gpl", "gnu", "gnu org (licenses|copyleft)( old licenses)? gpl"),
    *_name_rules("gpl", "gnu", "licence publique générale gnu"),
    *_name_rules(
        "gpl", "gnu", "licencia pública general (de )?gnu", "licença pública geral gnu"
    ),
    *_mention_rules("gpl", "gpl gpl2 gpl3 gplv2 gplv3", "gpl(v?[23])?( licen[cs]ed?)?"),
    *_name_rules(
        "gfdl", "gnu", "gnu free documentation licen[cs]e", "gnu (org licenses )?fdl"
    ),
    *_mention_rules("gfdl", "gfdl", "gfdl"),
    *_wording_rules(
        "gfdl", "invariant", "with no invariant sections (with )?no front cover texts"
    ),
    *_name_rules("classpath-exception", "classpath", "classpath exception"),
    *_name_rules("gcc-exception", "gcc", "gcc runtime library exception"),
    *_name_rules(
        "autoconf-exception", "autoconf", "autoconf (configure script )?exception"
    ),
    *_wording_rules(
        "font-exception", "font", "if you create a document which uses this font"
    ),
    *_wording_rules(
        "fsf-permissive",
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
    *_wording_rules(
        "fsf-permissive", "unlimited", "foundation gives unlimited permission to copy"
    ),
]

_PERMISSIVE = [
    *_name_rules("mit-0", "mit", "mit (0|no attribution)( licen[cs]e)?"),
    *_name_rules(
        "mit", "mit", "mit (x11 |expat |style )?licen[cs]ed?", "licen(se|ce|cia|ça) mit"
    ),
    *_name_rules(
        "mit",
        "mit",
        "mit lizenz",
        "opensource org licenses? mit",
        "license identifier mit",
    ),
    *_name_rules("mit", "expat", "expat licen[cs]e"),
    *_wording_rules(
        "mit", "hereby", "permission is hereby granted free of charge to any person"
    ),
    *_wording_rules(
        "mit", "portions", "shall be included in all copies or substantial portions"
    ),
    *_name_rules("x11", "x11", "x11 licen[cs]e"),
    *_wording_rules(
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    *_name_rules("apache", "apache", "apache (software |public )?licen[cs]e"),
    *_name_rules(
        "apache",
        "apache",
        "apache v?[12]( [01])? licen[cs]ed?",
        "licen(se|ce|cia|ça) apache",
    ),
    *_name_rules(
        "apache", "apache", "apache org licenses license", "license identifier apache"
    ),
    *_wording_rules(
        "apache",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    *_name_rules("llvm-exception", "llvm", "llvm exceptions?"),
    *_name_rules(
        "0bsd", "0bsd bsd", "0bsd|(zero clause bsd|bsd zero clause)( licen[cs]e)?"
    ),
    *_name_rules("bsd-2-clause", "bsd", "bsd (2|two) clause", "(2|two) clause bsd"),
    *_name_rules("bsd-2-clause", "bsd freebsd", "(simplified bsd|freebsd) licen[cs]e"),
    *_name_rules("bsd-3-clause", "bsd", "bsd (3|three) clause", "(3|three) clause bsd"),
    *_name_rules("bsd-3-clause", "bsd", "(new|modified|revised) bsd licen[cs]e"),
    *_wording_rules(
        "bsd-3-clause", "endorse", "be used to endorse or promote products derived from"
    ),
    *_name_rules(
        "bsd-4-clause", "bsd", "bsd (4|four) clause", "((4|four) clause|original) bsd"
    ),
    *_wording_rules(
        "bsd-4-clause",
        "mentioning",
        "all advertising materials mentioning features or use",
    ),
    *_mention_rules(
        "bsd", "bsd", "bsd (style |like )?licen[cs]ed?", "licen(se|ce|cia) bsd"
    ),
    *_wording_rules(
        "bsd", "redistribution", "redistribution and use in source and binary forms"
    ),
    *_name_rules("isc", "isc", "isc licen[cs]ed?", "licen[cs]e (identifier )?isc"),
    *_wording_rules(
        "isc", "hereby", "for any purpose with or without fee is hereby granted"
    ),
    *_name_rules(
        "zlib", "zlib", "zlib (libpng )?licen[cs]e", "license identifier zlib"
    ),
    *_wording_rules(
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    *_name_rules("boost", "boost", "boost software licen[cs]e", "boost org license"),
    *_name_rules("boost", "bsl", "bsl 1 0"),
    *_name_rules("python", "python", "python software foundation licen[cs]e"),
    *_name_rules("python", "psf", "psf licen[cs]e( agreement)?"),
    *_name_rules("php", "php", "php licen[cs]e"),
    *_name_rules("ruby", "ruby", "ruby (s )?licen[cs]e"),
    *_name_rules("postgresql", "postgresql", "postgresql licen[cs]e"),
    *_name_rules("openssl", "openssl ssleay", "(openssl|original ssleay) licen[cs]e"),
    *_wording_rules(
        "openssl", "openssl", "includes software developed by the openssl project"
    ),
    *_name_rules("openldap", "openldap", "openldap public licen[cs]e"),
    *_name_rules("curl", "curl", "curl licen[cs]e"),
    *_name_rules(
        "ncsa", "ncsa", "(university of illinois )?ncsa (open source )?licen[cs]e"
    ),
    *_name_rules("unicode", "unicode", "unicode (inc )?licen[cs]e( agreement)?"),
    *_name_rules("icu", "icu", "icu licen[cs]e"),
    *_name_rules(
        "w3c", "w3c", "w3c (software|document)( and document)?( notice and)? licen[cs]e"
    ),
    *_name_rules("afl", "academic", "academic free licen[cs]e"),
    *_name_rules("ecl", "educational", "educational community licen[cs]e"),
    *_name_rules("upl", "permissive", "universal permissive licen[cs]e"),
    *_name_rules("mulan", "mulan", "mulan (psl|permissive software licen[cs]e)"),
    *_name_rules("blue-oak", "oak", "blue oak model licen[cs]e"),
    *_name_rules("zpl", "zope", "zope public licen[cs]e"),
    *_name_rules("freetype", "freetype", "freetype (project )?licen[cs]e"),
    *_name_rules("hpnd", "disclaimer", "historical permission notice and disclaimer"),
    *_wording_rules("json", "evil", "the software shall be used for good not evil"),
    *_name_rules("beerware", "beerware ware", "beer ?ware licen[cs]e"),
    *_name_rules("wtfpl", "wtfpl", "wtfpl"),
    *_name_rules("artistic", "perl clarified", "(perl|clarified) artistic licen[cs]e"),
    *_build_rules(
        "artistic", NAME, "artistic", "artistic (licen[cs]e )?(version |v)?[12] 0"
    ),
    *_wording_rules(
        "artistic", "perl", "under the same terms as (the )?perl (5 )?itself"
    ),
]

_RECIPROCAL = [
    *_name_rules("mpl", "mozilla", "mozilla public licen[cs]e", "mozilla org mpl"),
    *_build_rules("mpl", MENTION, "mpl", "mpl v?(1 [01]|2( 0)?)"),
    *_wording_rules(
        "mpl", "mpl", "if a copy of the mpl was not distributed with this file"
    ),
    *_name_rules("npl", "netscape", "netscape public licen[cs]e"),
    *_name_rules(
        "epl", "eclipse", "eclipse public licen[cs]e", "eclipse org legal epl"
    ),
    *_build_rules("epl", MENTION, "epl", "epl v?[12] 0"),
    *_name_rules("edl", "eclipse", "eclipse distribution licen[cs]e"),
    *_name_rules("cpl", "license licence", "common public licen[cs]e"),
    *_name_rules("cpal", "attribution", "common public attribution licen[cs]e"),
    *_name_rules(
        "cddl", "license licence", "common development and distribution licen[cs]e"
    ),
    *_mention_rules("cddl", "cddl", "cddl"),
    *_name_rules("eupl", "license licence", "european union public licen[cs]e"),
    *_mention_rules("eupl", "eupl", "eupl"),
    *_name_rules("cecill-b", "cecill", "cecill b"),
    *_name_rules("cecill-c", "cecill", "cecill c"),
    *_mention_rules("cecill", "cecill", "cecill( licen[cs]e)?"),
    *_name_rules("osl", "license licence", "open software licen[cs]e"),
    *_name_rules("ms-pl", "microsoft", "microsoft (public|permissive) licen[cs]e"),
    *_name_rules("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    *_name_rules("apsl", "apple", "apple public source licen[cs]e"),
    *_name_rules("ipl", "ibm", "ibm public licen[cs]e"),
    *_name_rules("rpl", "reciprocal", "reciprocal public licen[cs]e"),
    *_name_rules("qpl", "license licence", "q public licen[cs]e"),
    *_name_rules("lppl", "latex", "latex project public licen[cs]e"),
    *_mention_rules("lppl", "lppl", "lppl"),
    *_name_rules("erlang", "erlang", "erlang public licen[cs]e"),
    *_name_rules("sleepycat", "sleepycat", "sleepycat (public )?licen[cs]e"),
    *_name_rules("nasa", "nasa", "nasa open source agreement"),
    *_name_rules("vim", "vim", "vim licen[cs]e"),
    *_name_rules("cern-ohl", "cern", "cern (ohl|open hardware licen[cs]e)"),
    *_name_rules("ofl", "font", "(sil )?open font licen[cs]e"),
    *_build_rules("ofl", MENTION, "ofl", "sil (org )?ofl|ofl 1 1"),
]

_DATA_AND_MODELS = [
    *_name_rules("odbl", "database", "open (data commons open )?database licen[cs]e"),
    *_mention_rules("odbl", "odbl", "odbl"),
    *_name_rules("odc-by", "commons", "open data commons attribution( licen[cs]e)?"),
    *_mention_rules("odc-by", "odc", "odc by"),
    *_name_rules("pddl", "dedication", "public domain dedication (and )?licen[cs]e"),
    *_name_rules(
        "cdla-permissive", "permissive", "(cdla|data licen[cs]e agreement) permissive"
    ),
    *_name_rules(
        "cdla-sharing", "cdla agreement", "(cdla|data licen[cs]e agreement) sharing"
    ),
    *_name_rules("ogl", "license licence", "open government licen[cs]e"),
    *_name_rules("open-parliament", "parliament", "open parliament licen[cs]e"),
    *_name_rules("etalab", "ouverte", "licence ouverte( open licence| etalab)?"),
    *_name_rules(
        "dl-de", "datenlizenz", "datenlizenz deutschland( namensnennung| zero)?"
    ),
    *_name_rules("nlod", "norwegian", "norwegian licen[cs]e for open government data"),
    *_name_rules(
        "free-art", "license licence", "free art licen[cs]e", "licence art libre"
    ),
    *_name_rules("open-publication", "publication", "open publication licen[cs]e"),
    *_name_rules("open-game", "license licence", "open gam(e|ing) licen[cs]e"),
    *_name_rules(
        "openrail", "openrail rail", "(creativeml |bigscience )?open ?rail( m)?"
    ),
    *_name_rules("openrail", "license licence", "responsible ai licen[cs]e"),
]

_SOURCE_AVAILABLE = [
    *_name_rules("sspl", "license licence", "server side public licen[cs]e"),
    *_mention_rules("sspl", "sspl", "sspl"),
    *_name_rules("busl", "license licence", "business source licen[cs]e"),
    *_mention_rules("busl", "busl", "busl"),
    *_name_rules("elastic", "elastic", "elastic licen[cs]e"),
    *_name_rules("fsl", "functional", "functional source licen[cs]e"),
    *_name_rules("commons-clause", "commons", "commons clause( licen[cs]e condition)?"),
    *_name_rules(
        "polyform", "polyform", "polyform (noncommercial|shield|strict|small business)"
    ),
    *_name_rules("prosperity", "prosperity", "prosperity public licen[cs]e"),
    *_name_rules("hippocratic", "hippocratic", "hippocratic licen[cs]e"),
]

_RIGHTS = [
    *_name_rules(
        "unlicense", "unlicense", "(the|identifier) unlicense", "unlicense org"
    ),
    *_wording_rules(
        "unlicense",
        "unencumbered",
        "unencumbered software released into the public domain",
    ),
    *_name_rules("public-domain", "domain", "public domain mark"),
    *_name_rules(
        "public-domain", "creativecommons", "creativecommons org publicdomain mark"
    ),
    *_build_rules(
        "public-domain", NAME, "domain", "(released|placed) (in|into) the public domain"
    ),
    *_build_rules(
        "public-domain", NAME, "domain", "(released|dedicated) to the public domain"
    ),
    *_build_rules(
        "public-domain",
        NAME,
        "domain",
        "this (work|file|code|text) is in the public domain",
    ),
    *_build_rules(
        "public-domain", MENTION, "copyright", "no known copyright( restrictions)?"
    ),
    *_build_rules("public-domain", MENTION, "reserved", "no rights reserved"),
    *_build_rules("public-domain", MENTION, "gemeinfrei", "(ist|sind) gemeinfrei"),
    *_build_rules(
        "reserved",
        NAME,
        "reserved",
        "all (other rights( are)?|rights are|right) reserved",
    ),
    *_build_rules(
        "reserved", NAME, "droits", "tous (les )?droits (sont )?r[eéÉ]serv[eéÉ]s"
    ),
    *_build_rules(
        "reserved", NAME, "vorbehalten", "alle rechte (sind |bleiben )?vorbehalten"
    ),
    *_build_rules(
        "reserved", NAME, "derechos", "todos los derechos (están )?reservados"
    ),
    *_build_rules("reserved", NAME, "derechos", "reservados todos los derechos"),
    *_build_rules("reserved", NAME, "direitos", "todos os direitos (são )?reservados"),
    *_build_rules("reserved", NAME, "diritti", "tutti i diritti (sono )?riservati"),
    *_build_rules("reserved", NAME, "voorbehouden", "alle rechten voorbehouden"),
    *_build_rules("reserved", NAME, "prawa", "wszelkie prawa zastrze[zżŻ]one"),
    *_build_rules("reserved", NAME, "защищены", "[Вв]се права защищены"),
    *_build_rules("proprietary", NAME, "proprietary", "proprietary and confidential"),
    *_build_rules("proprietary", NAME, "proprietary", "confidential and proprietary"),
    *_build_rules("proprietary", NAME, "agreement", "end user licen[cs]e agreement"),
    *_build_rules("proprietary", MENTION, "eula", "eula"),
    *_wording_rules(
        "proprietary", "reproduced", r"no part of this \S+ may be reproduced"
    ),
    *_wording_rules(
        "proprietary", "copying", r"unauthori[sz]ed copying( \S+){0,10} prohibited"
    ),
    *_wording_rules(
        "proprietary", "rewritten", "may not be published broadcast rewritten or"
    ),
    *_wording_rules("proprietary", "licensed", "software is licensed not sold"),
    *_build_rules(
        "non-commercial", MENTION, "commercial", "non commercial (use|purposes) only"
    ),
    *_build_rules(
        "non-commercial", MENTION, "noncommercial", "noncommercial (use|purposes) only"
    ),
    *_build_rules("non-commercial", MENTION, "commercial", "not for commercial use"),
    *_wording_rules(
        "no-training",
        "training",
        "not be used for (ai|machine learning|model) training",
    ),
    *_wording_rules(
        "no-training",
        "train",
        "not be used to train (ai|machine learning|language models)",
    ),
    *_wording_rules(
        "no-training", "mining", "including (those|rights) for text and data mining"
    ),
]

_NEGATION_PATTERN = r"(not|never|no longer) (licen[cs]ed|released|distributed|available|covered) (under|by)"

_DENIALS = [
    *_build_rules(
        None, DENIAL, "gpl lgpl agpl", f"{_NEGATION_PATTERN} (the )?(gnu )?[al]?gpl"
    ),
    *_build_rules(
        None,
        DENIAL,
        "license licence",
        rf"{_NEGATION_PATTERN} (the |an? )?(\S+ ){{1,4}}?licen[cs]e",
    ),
    *_build_rules(
        None,
        DENIAL,
        "cc commons",
        f"{_NEGATION_PATTERN} (the |an? )?(cc|creative commons)",
    ),
    *_build_rules(
        None, DENIAL, "cc", "cc by (e ?mail|fax|post|mistake|accident|default)"
    ),
    *_build_rules(
        None,
        DENIAL,
        "gpl",
        "gpl (in)?compatible",
        "(in)?compatible with the (gnu )?gpl",
    ),
]

RULES: tuple[Rule, ...] = (
    *_BASE,
    *_CREATIVE_COMMONS,
    *_GNU,
    *_PERMISSIVE,
    *_RECIPROCAL,
    *_DATA_AND_MODELS,
    *_SOURCE_AVAILABLE,
    *_RIGHTS,
    *_DENIALS,
)
