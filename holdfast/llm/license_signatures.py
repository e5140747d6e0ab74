"""Regex signatures that identify licenses by name, standard notice or license text.

Patterns match whole words in normalized text (lowercase, single spaces), so ``v2.0`` becomes
``v2 0`` and a URL becomes a sequence of words. Every match of a pattern must contain its keyword.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Match precedence. When matches overlap, the one with the higher priority is kept."""

    FAMILY = 1
    NAME = 2
    WORDING = 3
    DENIAL = 4


CONFIDENCE_BY_PRIORITY = {
    Priority.FAMILY: 0.5,
    Priority.NAME: 0.85,
    Priority.WORDING: 0.95,
}


@dataclass(frozen=True)
class Signature:
    """A license detection rule. ``DENIAL`` rules have no label and only suppress overlapping matches."""

    label: str | None
    keyword: str
    pattern: str
    priority: Priority = Priority.NAME


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF = "(?:as published by the free software foundation (?:either )?)?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_SPDX = "spdx license identifier"

# (label, keyword, pattern) entries for unversioned mentions of a license family or a category of usage terms.
_FAMILIES = [
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache", "apache", "apache licen[cs]ed"),
    (
        "artistic",
        "artistic",
        f"artistic {_LICENSE} (?:as distributed with|that comes with) perl",
    ),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("bsd", "bsd", f"bsd (?:style |like |type )?{_LICENSE}d?"),
    ("bsd", "bsd", f"{_LICENSED_UNDER}bsd"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("cddl", "cddl", "cddl"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("creative-commons", "commons", f"creative commons (?:{_LICENSE}|lizenz)"),
    ("creative-commons", "commons", "licen(?:ce|cia|za) creative commons"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("eupl", "eupl", "eupl"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("gpl", "general", f"(?:gnu )?{_GPL}"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "gnu", f"gnu public {_LICENSE}"),
    ("gpl", "gnu", "licence publique générale (?:de )?gnu"),
    ("gpl", "gnu", "licencia pública general (?:de )?gnu"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) {_GPL}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser gpl"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    (
        "no-ai-training",
        "training",
        "(?:may|must|shall) not be used for (?:ai|machine learning|model) training",
    ),
    (
        "no-ai-training",
        "train",
        "(?:may|must|shall) not be used to train (?:ai|(?:large )?language models)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:rights (?:are )?reserved|is prohibited)",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "commercial use (?:is )?(?:strictly )?(?:prohibited|forbidden|not permitted)",
    ),
    (
        "non-commercial",
        "only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "droits", "tous droits r[ée]serv[ée]s"),
    ("proprietary", "derechos", "todos los derechos reservados"),
    ("proprietary", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("proprietary", "direitos", "todos os direitos reservados"),
    ("proprietary", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    (
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying (?:of this file via any medium )?is strictly prohibited",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "public-domain",
        "domain",
        "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|sont|placé|tombé) dans le domaine public"),
    ("public-domain", "dominio", "(?:es|son|está) (?:de|del|en el) dominio público"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
]

# Names, abbreviations, URLs and SPDX tags of specific licenses.
_NAMES = [
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "(?:bsd zero clause|zero clause bsd)"),
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("afl-3", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3"),
    ("agpl-3", "affero", f"affero (?:{_GPL}|gpl) {_FSF}{_VERSION_PREFIX}3"),
    ("agpl-3", "agpl", f"agpl {_VERSION_PREFIX}3"),
    ("agpl-3", "agplv3", "agplv3"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2",
    ),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2 (?:0 )?{_LICENSE}"),
    ("apache-2", "apache", f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    (
        "apache-2",
        "apache",
        f"(?:licen(?:ce|cia|se) apache|apache lizenz) {_VERSION_PREFIX}2",
    ),
    ("apache-2", "spdx", f"{_SPDX} apache 2 0"),
    ("apsl-2", "apple", f"apple public source {_LICENSE} {_VERSION_PREFIX}2"),
    ("artistic-1", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1"),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("beerware", "ware", f"beer ware {_LICENSE}"),
    ("blueoak-1", "oak", f"blue oak model {_LICENSE}"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-2-clause", "simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"(?:bsd 3 clause clear|clear bsd {_LICENSE})"),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)"),
    ("bsd-4-clause", "bsd", f"original bsd {_LICENSE}"),
    ("bsl-1", "boost", f"boost software {_LICENSE}"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("cc-by", "cc", "cc by (?:[1-4] [05]|licen[cs]e)"),
    ("cc-by", "cc", "(?<=under )cc by"),
    ("cc-by", "commons", _CC),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|paternité|atribución|reconocimiento)",
    ),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "commerciale", f"{_CC} pas d[ ’]utilisation commerciale"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    (
        "cc-by-nd",
        "namensnennung",
        "creative commons namensnennung keine bearbeitung(?:en)?",
    ),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0", "cc0", "cc0"),
    ("cc0", "commons", "creative commons (?:zero|public domain dedication)"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cddl-1", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("cecill-2", "cecill", f"cecill {_VERSION_PREFIX}2"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("commons-clause", "commons", f"commons clause (?:{_LICENSE}|restriction)"),
    ("cpal-1", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1", "common", f"common public {_LICENSE}"),
    ("cpol", "open", f"code ?project open {_LICENSE}"),
    ("dl-de-by-2", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("ecl-2", "educational", f"educational community {_LICENSE} {_VERSION_PREFIX}2"),
    ("edl-1", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2"),
    (
        "epl-1",
        "eclipse",
        f"eclipse (?:public {_LICENSE} {_VERSION_PREFIX}1|org legal epl v10)",
    ),
    ("epl-1", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2"),
    ("epl-2", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("etalab-2", "ouverte", f"licence ouverte (?:etalab )?{_VERSION_PREFIX}2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.2", "european", f"european union public {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("fal", "art", f"(?:free art {_LICENSE}|licence art libre)"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    (
        "gfdl-1.2",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("gfdl-1.3", "gfdl", f"gfdl {_VERSION_PREFIX}1 3"),
    ("gpl-1", "general", f"{_GPL} {_FSF}{_VERSION_PREFIX}1"),
    ("gpl-2", "general", f"{_GPL} (?:gpl )?{_FSF}{_VERSION_PREFIX}2"),
    ("gpl-2", "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl-2", "gpl", f"gpl {_VERSION_PREFIX}2"),
    ("gpl-2", "gplv2", "gplv2"),
    ("gpl-2", "gpl2", "gpl2"),
    (
        "gpl-2-classpath",
        "classpath",
        f"gpl {_VERSION_PREFIX}2 (?:0 )?(?:only )?with (?:the )?classpath exception",
    ),
    ("gpl-3", "general", f"{_GPL} (?:gpl )?{_FSF}{_VERSION_PREFIX}3"),
    ("gpl-3", "gnu", f"version 3 of the gnu {_GPL}"),
    ("gpl-3", "gpl", f"gpl {_VERSION_PREFIX}3"),
    ("gpl-3", "gplv3", "gplv3"),
    ("gpl-3", "gpl3", "gpl3"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2", "general", f"(?:library|lesser) {_GPL} {_FSF}{_VERSION_PREFIX}2"),
    ("lgpl-2", "lgpl", f"lgpl {_VERSION_PREFIX}2"),
    ("lgpl-2.1", "lesser", f"lesser (?:{_GPL}|gpl) {_FSF}{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3", "lesser", f"lesser (?:{_GPL}|gpl) {_FSF}{_VERSION_PREFIX}3"),
    ("lgpl-3", "lgpl", f"lgpl {_VERSION_PREFIX}3"),
    ("lgpl-3", "lgplv3", "lgplv3"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("miros", "miros", f"miros {_LICENSE}"),
    ("mit", "mit", f"mit (?:style |x11 )?{_LICENSE}d?"),
    ("mit", "under", f"{_LICENSED_UNDER}mit(?! 0| no attribution)"),
    ("mit", "mit", "licen(?:se|ce|cia) mit(?! 0)"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "opensource", f"{_OSI_SITE} mit(?! 0)"),
    ("mit", "spdx", f"{_SPDX} mit(?! 0)"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2"),
    ("mpl-2", "mpl", f"mpl {_VERSION_PREFIX}2"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    (
        "mulanpsl-2",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl-1", "database", f"open database {_LICENSE}"),
    ("odbl-1", "odbl", "odbl"),
    ("odc-by-1", "commons", "open data commons attribution"),
    ("odc-by-1", "odc", "odc by"),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1"),
    ("ogl-3", "government", f"open government {_LICENSE} {_VERSION_PREFIX}3"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("openrail", "rail", f"open rail (?:m )?{_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("osl-3", "software", f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3"),
    ("pddl-1", "dedication", f"public domain dedication and {_LICENSE}"),
    ("pddl-1", "pddl", "(?:odc pddl|pddl 1 0)"),
    (
        "php-3",
        "php",
        f"(?:php {_LICENSE} {_VERSION_PREFIX}3|version 3 01? of the php {_LICENSE})",
    ),
    ("polyform-nc", "polyform", f"polyform {_NC}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2", "python", f"python software foundation {_LICENSE}"),
    ("psf-2", "psf", f"psf {_LICENSE}"),
    ("public-domain-mark", "mark", "public ?domain mark"),
    ("qpl-1", "q", f"q public {_LICENSE}"),
    ("rpl-1.5", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", f"(?:ruby (?:s )?{_LICENSE}|under the same terms as ruby)"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("sspl-1", "server", f"server side public {_LICENSE}"),
    ("sspl-1", "sspl", "sspl"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl-2", "zope", f"zope public {_LICENSE}"),
]

# Distinctive phrases from a license's text or standard notice that identify it even when it is not named.
_WORDINGS = [
    (
        "agpl-3",
        "interacting",
        "prominently offer all users interacting with it remotely through a computer network",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution 1 definitions",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of(?: [^ ]+){1,20}? may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1",
        "organization",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice and this notice",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "gpl-2",
        "licenses",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3",
        "copyleft",
        "is a free copyleft license for software and other kinds of works(?! specifically)",
    ),
    (
        "hpnd",
        "fee",
        "modify and distribute this software and its documentation for any purpose and without fee",
    ),
    (
        "isc",
        "fee",
        "copy modify and (?:or )?distribute this software for any purpose with or without fee",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "us-government",
        "government",
        "(?:is a )?work of the (?:united states|u s|us) (?:federal )?government",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# Phrases indicating that a license does not apply. They extend to the first word of its name so the matches overlap.
_DENIALS = [
    (
        None,
        "under",
        f"(?:not|never|no longer|isn t|aren t) {_LICENSED_UNDER}(?:gnu )?[^ ]+",
    ),
    (
        None,
        "covered",
        "(?:not|no longer|isn t|aren t) covered by (?:the |an? )?(?:gnu )?[^ ]+",
    ),
    (None, "incompatible", "incompatible with (?:the |an? )?(?:gnu )?[^ ]+"),
    (None, "compatible", "compatible with (?:the |an? )?(?:gnu )?[^ ]+"),
    (
        None,
        "domain",
        "(?:not|never) (?:placed|released|dedicated) (?:in|into|to) the public domain",
    ),
]

_SIGNATURES_BY_PRIORITY = {
    Priority.DENIAL: _DENIALS,
    Priority.WORDING: _WORDINGS,
    Priority.NAME: _NAMES,
    Priority.FAMILY: _FAMILIES,
}

SIGNATURES = tuple(
    Signature(*entry, priority)
    for priority, entries in _SIGNATURES_BY_PRIORITY.items()
    for entry in entries
)
