"""ICD-10-CM rule tables of the diagnosis stage, held as data.

Cancer-type tokens: a three-character token (``_`` matches any character)
matches its dotted codes (``C15`` matches ``C15.%``); a longer token matches
as a prefix (``C83.0`` matches ``C83.0%``). ``exact`` adds undotted codes
matched as a whole, and the ``except`` lists remove codes or prefixes.
Rules apply in order and the first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clotwatch.functions.text import literal_map, map_get
from clotwatch.operators.rules import classify_first_match

# (cancer type, tokens, exact codes, excluded exact codes, excluded prefixes)
CANCER_RULES = [
    ("head and neck", ["C0_", "C10", "C11", "C12", "C13", "C14", "C30", "C31", "C32", "C33"],
     ["C01", "C07", "C12", "C33"], [], []),
    ("gi_esophageal", ["C15"], [], [], []),
    ("gi_gastric", ["C16"], [], [], []),
    ("gi_intestinal", ["C17"], [], [], []),
    ("gi_colorectal", ["C18", "C19", "C20"], ["C19", "C20"], [], []),
    ("gi_anal", ["C21"], [], [], []),
    ("gi_liver", ["C22"], [], ["C22.1"], []),
    ("gi_cholangio and gallbladder", ["C23", "C24"], ["C23", "C22.1"], [], []),
    ("gi_pancreas", ["C25"], [], [], []),
    ("lung", ["C34"], [], [], []),
    ("thoracic_other", ["C37", "C38", "C45"], ["C37"], [], []),
    ("sarcoma_soft tissue", ["C40", "C41", "C49"], [], [], ["C49.A"]),
    ("peritoneal/retroperitoneal", ["C48"], [], [], []),
    ("sarcoma_gist", ["C49.A"], [], [], []),
    ("sarcoma_kaposi", ["C46"], [], [], []),
    ("melanoma", ["C43"], [], [], []),
    ("breast", ["C50"], [], [], []),
    ("gyn_vulvar", ["C51"], [], [], []),
    ("gyn_vaginal", ["C52"], ["C52"], [], []),
    ("gyn_cervical", ["C53"], [], [], []),
    ("gyn_uterine", ["C54", "C55"], ["C55"], [], []),
    ("gyn_ovarian", ["C56", "C57.0"], [], [], []),
    ("gu_penile", ["C60"], [], [], []),
    ("prostate", ["C61"], ["C61"], [], []),
    ("gu_testicular", ["C62"], [], [], []),
    ("gu_kidney", ["C64"], [], [], []),
    ("gu_urothelial", ["C65", "C66"], [], [], []),
    ("gu_bladder", ["C67"], [], [], []),
    ("eye and orbit", ["C69"], [], [], []),
    ("cns", ["C70", "C71"], [], [], []),
    ("nervous system", ["C47", "C72"], [], [], []),
    ("thyroid", ["C73"], ["C73"], [], []),
    ("endocrine", ["C74", "C75"], [], [], []),
    ("net_malignant/carcinoid", ["C7A"], [], [], []),
    ("lymphoma_hodgkin", ["C81"], [], [], []),
    ("lymphoma_follicular", ["C82"], [], [], ["C82.6"]),
    ("lymphoma_cll/sll", ["C83.0", "C91.1"], [], [], []),
    ("lymphoma_mantle", ["C83.1"], [], [], []),
    ("lymphoma_dlbcl", ["C83.2", "C83.3", "C83.4", "C83.6", "C83.8", "C85.2", "C85.8"], [], [], []),
    ("lymphoma_lymphoblastic", ["C83.5"], [], [], []),
    ("lymphoma_burkitt", ["C83.7", "C91.A"], [], [], []),
    ("lymphoma_systemic t and nk", ["C84", "C86", "C91.5", "C91.6"], [], [],
     ["C84.0", "C84.1", "C84.A", "C86.3", "C86.6"]),
    ("lymphoma_cutaneous t cell", ["C84.0", "C84.1", "C84.A", "C86.3", "C86.6"], [], [], []),
    ("lymphoma_other", ["C88", "C91.2", "C91.3", "C91.4"], [], [], []),
    ("myeloma", ["C90"], [], [], []),
    ("leukemia_all", ["C91.0"], [], [], []),
    ("leukemia_aml", ["C92.0", "C92.3", "C92.4", "C92.5", "C92.6", "C92.A", "C93.0", "C94.0",
                      "C94.2", "C94.3", "C94.4", "C95.0"], [], [], []),
    ("mpn_cml", ["C92.1"], [], [], []),
    ("mpn_cmml", ["C92.2", "C93.1", "C93.2", "C93.3"], [], [], []),
    ("mpn_mast", ["C96.2", "D47.0"], [], [], []),
    ("mpn_pv", ["D45"], ["D45"], [], []),
    ("mpn_et", ["D47.3"], [], [], []),
    ("mpn_pmf", ["D47.1", "D47.4"], [], [], []),
    ("mds", ["D46", "C94.6"], [], [], []),
]

# VTE codes by type, matched exactly.
VTE_CODES = {
    "Acute PE": ["I26.02", "I26.09", "I26.92", "I26.93", "I26.94", "I26.99"],
    "Acute LE-DVT": [
        "I80.10", "I80.11", "I80.12", "I80.13", "I80.201", "I80.202", "I80.203", "I80.209",
        "I80.211", "I80.212", "I80.213", "I80.219", "I80.221", "I80.222", "I80.223", "I80.229",
        "I80.231", "I80.232", "I80.233", "I80.239", "I80.241", "I80.242", "I80.243", "I80.249",
        "I80.251", "I80.252", "I80.253", "I80.259", "I80.291", "I80.292", "I80.293", "I80.299",
        "I82.220", "I82.401", "I82.402", "I82.403", "I82.409", "I82.411", "I82.412", "I82.413",
        "I82.419", "I82.421", "I82.422", "I82.423", "I82.429", "I82.431", "I82.432", "I82.433",
        "I82.439", "I82.441", "I82.442", "I82.443", "I82.449", "I82.451", "I82.452", "I82.453",
        "I82.459", "I82.461", "I82.462", "I82.463", "I82.469", "I82.491", "I82.492", "I82.493",
        "I82.499", "I82.4Y1", "I82.4Y2", "I82.4Y3", "I82.4Y9", "I82.4Z1", "I82.4Z2", "I82.4Z3",
        "I82.4Z9",
    ],
    "Acute UE-DVT": [
        "I82.210", "I82.290", "I82.621", "I82.622", "I82.623", "I82.629", "I82.A11", "I82.A12",
        "I82.A13", "I82.A19", "I82.B11", "I82.B12", "I82.B13", "I82.B19", "I82.C11", "I82.C12",
        "I82.C13", "I82.C19", "I82.601", "I82.602", "I82.603", "I82.609",
    ],
    "Chronic PE": ["I27.82"],
    "Chronic DVT": [
        "I82.211", "I82.221", "I82.291", "I82.501", "I82.502", "I82.503", "I82.509", "I82.511",
        "I82.512", "I82.513", "I82.519", "I82.521", "I82.522", "I82.523", "I82.529", "I82.531",
        "I82.532", "I82.533", "I82.539", "I82.541", "I82.542", "I82.543", "I82.549", "I82.551",
        "I82.552", "I82.553", "I82.559", "I82.561", "I82.562", "I82.563", "I82.569", "I82.591",
        "I82.592", "I82.593", "I82.599", "I82.5Y1", "I82.5Y2", "I82.5Y3", "I82.5Y9", "I82.5Z1",
        "I82.5Z2", "I82.5Z3", "I82.5Z9", "I82.701", "I82.702", "I82.703", "I82.709", "I82.721",
        "I82.722", "I82.723", "I82.729", "I82.891", "I82.91", "I82.A21", "I82.A22", "I82.A23",
        "I82.A29", "I82.B21", "I82.B22", "I82.B23", "I82.B29", "I82.C21", "I82.C22", "I82.C23",
        "I82.C29",
    ],
    "Historic VTE": ["Z86.711", "Z86.718"],
}

# Metastatic: codes starting with these (C77, regional nodes, is not one).
METASTATIC_PREFIXES = ["C78", "C79", "C80", "C7B"]

# Paralysis: these exact codes, or codes starting with the prefixes.
PARALYSIS_EXACT = ["G04.1", "G11.4", "G80.1", "G80.2"]
PARALYSIS_PREFIXES = ["G81", "G82", "G83.0", "G83.1", "G83.2", "G83.3", "G83.4", "G83.9"]

# Cancer categories without a cancer type: skin and secondary or unspecified sites.
NON_PRIMARY_CANCER_PREFIXES = ["C44", "C4A", "C77", "C78", "C79", "C80", "C7B"]


def _token_match(code: Column, token: str) -> Column:
    return code.like(f"{token}.%") if len(token) == 3 else code.like(f"{token}%")


def _rule_predicate(code: Column, tokens, exact, ex_exact, ex_prefix) -> Column:
    inc = F.lit(False)
    for t in tokens:
        inc = inc | _token_match(code, t)
    if exact:
        inc = inc | code.isin(exact)
    exc = F.lit(False)
    if ex_exact:
        exc = exc | code.isin(ex_exact)
    for p in ex_prefix:
        exc = exc | code.startswith(p)
    return inc & ~exc


def cancer_type_by_rules(code: Column) -> Column:
    """Cancer type by evaluating the ordered rules one by one.

    The rules as written; tests check the compiled lookups against it.
    """
    return classify_first_match([(label, _rule_predicate(code, *rest)) for label, *rest in CANCER_RULES])


def _token_matches_py(code: str, token: str) -> bool:
    if len(token) == 3:
        return len(code) >= 4 and code[3] == "." and all(t in ("_", c) for t, c in zip(token, code[:3]))
    return code.startswith(token)


def _first_rule_py(code: str) -> str | None:
    """The first matching rule's type for one code, evaluated in Python."""
    for label, tokens, exact, ex_exact, ex_prefix in CANCER_RULES:
        hit = any(_token_matches_py(code, t) for t in tokens) or code in exact
        if hit and code not in ex_exact and not any(code.startswith(p) for p in ex_prefix):
            return label
    return None


def _compiled_lookups() -> tuple[dict, dict, dict]:
    """Compile the ordered rules into exact-code, five-character and category lookups.

    Rule tokens are at most five characters, so a code's type depends only on
    whether it equals a listed exact code, on its first five characters when
    those are a listed prefix, and otherwise on its three-character category.
    Each key's type is found by running the ordered rules on a representative
    code, so the lookups agree with the rules by construction.
    """
    exact_keys, prefix_keys, category_keys = set(), set(), set()
    for _, tokens, exact, ex_exact, ex_prefix in CANCER_RULES:
        exact_keys.update(exact)
        exact_keys.update(ex_exact)
        for t in [*tokens, *ex_prefix]:
            if len(t) == 3:
                cats = [t[:2] + str(d) for d in range(10)] if t[2] == "_" else [t]
                category_keys.update(cats)
            else:
                prefix_keys.add(t)
                category_keys.add(t[:3])
    # '#' appears in no token, so a representative never hits a longer key.
    exact = {k: _first_rule_py(k) for k in exact_keys}
    prefix = {k: _first_rule_py(k + "#") for k in prefix_keys}
    category = {k: _first_rule_py(k + ".#") for k in category_keys}
    return exact, prefix, category


_COMPILED = _compiled_lookups()


def cancer_type(code: Column) -> Column:
    """Cancer type of a normalized ICD-10-CM code, or NULL.

    Three map lookups instead of one pattern test per rule: the exact code,
    then its first five characters, then its dotted three-character category.
    """
    exact, prefix, category = (literal_map(m) for m in _COMPILED)
    k5 = F.substring(code, 1, 5)
    dotted = F.substring(code, 4, 1) == "."
    by_category = F.when(dotted, map_get(category, F.substring(code, 1, 3)))
    by_prefix = F.when(F.map_contains_key(prefix, k5), map_get(prefix, k5)).otherwise(by_category)
    return F.when(F.map_contains_key(exact, code), map_get(exact, code)).otherwise(by_prefix)


VTE_TYPE = {code: label for label, codes in VTE_CODES.items() for code in codes}


def vte_type(code: Column) -> Column:
    """VTE type of a normalized code, or NULL."""
    return map_get(literal_map(VTE_TYPE), code)


def is_metastatic(code: Column) -> Column:
    cond = F.lit(False)
    for p in METASTATIC_PREFIXES:
        cond = cond | code.startswith(p)
    return cond


def is_paralysis(code: Column) -> Column:
    cond = code.isin(PARALYSIS_EXACT)
    for p in PARALYSIS_PREFIXES:
        cond = cond | code.startswith(p)
    return cond
