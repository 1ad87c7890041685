"""Anticancer agents by therapy class, and the rule that reduces a drug name to its agent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clotwatch.functions.text import leading_token, map_lookup

# Agent names (upper case) of each therapy class.
THERAPY_AGENTS = {
    "chemo": """
        ALTRETAMINE AMSACRINE ASPARAGINASE AZACITIDINE BENDAMUSTINE BLEOMYCIN BUSULFAN CABAZITAXEL
        CALASPARGASE CAPECITABINE CARBOPLATIN CARMUSTINE CHLORAMBUCIL CISPLATIN CLADRIBINE
        CLOFARABINE CYCLOPHOSPHAMIDE CYTARABINE DACARBAZINE DACTINOMYCIN DAUNORUBICIN DECITABINE
        DOCETAXEL DOXORUBICIN EPIRUBICIN ERIBULIN ETOPOSIDE FOTEMUSTINE FLOXURIDINE FLUDARABINE
        FLUOROURACIL GEMCITABINE HYDROXYUREA IDARUBICIN IFOSFAMIDE IRINOTECAN IXABEPILONE LOMUSTINE
        LURBINECTEDIN MECHLORETHAMINE MELPHALAN MERCAPTOPURINE METHOTREXATE MITOMYCIN MITOXANTRONE
        NELARABINE OMACETAXINE OXALIPLATIN PACLITAXEL PEGASPARGASE PEMETREXED PENTOSTATIN PLICAMYCIN
        PORFIMER PRALATREXATE PROCARBAZINE RALTITREXED STREPTOZOCIN TEGAFUR TEMOZOLOMIDE TENIPOSIDE
        THIOGUANINE THIOTEPA TOPOTECAN TRABECTEDIN TRIFLURIDINE TREOSULFAN URACIL VALRUBICIN
        VINBLASTINE VINCRISTINE VINDESINE VINFLUNINE VINORELBINE
    """,
    "endo": """
        ABARELIX ABIRATERONE AMINOGLUTETHIMIDE ANASTROZOLE APALUTAMIDE BICALUTAMIDE BUSERELIN
        CYPROTERONE DAROLUTAMIDE DEGARELIX ENZALUTAMIDE ESTRAMUSTINE EXEMESTANE FLUTAMIDE FULVESTRANT
        GOSERELIN HISTRELIN LETROZOLE LEUPROLIDE MITOTANE NILUTAMIDE RELUGOLIX TAMOXIFEN TESTOLACTONE
        TOREMIFENE TRIPTORELIN
    """,
    "target": """
        ABEMACICLIB ACALABRUTINIB ADAGRASIB AFATINIB AFLIBERCEPT ALECTINIB ALEMTUZUMAB ALPELISIB
        AMIVANTAMAB ARSENIC ASCIMINIB AVAPRITINIB AVUTOMETINIB AXITINIB BELANTAMAB BELINOSTAT
        BELZUTIFAN BEVACIZUMAB BEXAROTENE BINIMETINIB BLINATUMOMAB BORTEZOMIB BOSUTINIB BRENTUXIMAB
        BRIGATINIB CABOZANTINIB CAPIVASERTIB CAPMATINIB CARFILZOMIB CERITINIB CETUXIMAB COBIMETINIB
        COPANLISIB CRIZOTINIB DABRAFENIB DACOMITINIB DARATUMUMAB DASATINIB DEFACTINIB DEMCIZUMAB
        DOSTARLIMAB DATOPOTAMAB DINUTUXIMAB DUVELISIB EFLORNITHINE ELACESTRANT ELOTUZUMAB ELRANATAMAB
        ENASIDENIB ENCORAFENIB ENFORTUMAB ENSARTINIB ENTRECTINIB EPCORITAMAB ERDAFITINIB ERLOTINIB
        EVEROLIMUS FEDRATINIB FRUQUINTINIB FUTIBATINIB GEFITINIB GEMTUZUMAB GILTERITINIB GLASDEGIB
        IBRUTINIB IBRITUMOMAB IDELALISIB IMATINIB IMETELSTAT INAVOLISIB INFIGRATINIB INOTUZUMAB
        ISATUXIMAB IVOSIDENIB IXAZOMIB LAPATINIB LAROTRECTINIB LENALIDOMIDE LENVATINIB LONCASTUXIMAB
        LORLATINIB MARGETUXIMAB MIDOSTAURIN MIRDAMETINIB MIRVETUXIMAB MOBOCERTINIB MOGAMULIZUMAB
        MOMELOTINIB MOSUNETUZUMAB MOXETUMOMAB NAXITAMAB NECITUMUMAB NERATINIB NILOTINIB NIRAPARIB
        NIROGACESTAT OBINUTUZUMAB OFATUMUMAB OLAPARIB OLARATUMAB OLUTASIDENIB OSIMERTINIB PACRITINIB
        PALBOCICLIB PAMREVLUMAB PANITUMUMAB PANOBINOSTAT PAZOPANIB PEMIGATINIB PERTUZUMAB PEXIDARTINIB
        PIMITESPIB PIRTOBRUTINIB PLITIDEPSIN POLATUZUMAB POMALIDOMIDE PONATINIB PRALSETINIB
        QUIZARTINIB RAMUCIRUMAB REGORAFENIB REVUMENIB RIBOCICLIB RIPRETINIB RITUXIMAB ROMIDEPSIN
        RUCAPARIB RUXOLITINIB SACITUZUMAB SELINEXOR SELPERCATINIB SELUMETINIB SILTUXIMAB SONIDEGIB
        SORAFENIB SOTORASIB SUNITINIB TAFASITAMAB TAGRAXOFUSP TALAZOPARIB TALQUETAMAB TAZEMETOSTAT
        TEBENTAFUSP TECLISTAMAB TELISOTUZUMAB TELOTRISTAT TEMSIROLIMUS TEPOTINIB THALIDOMIDE TISOTUMAB
        TIVOZANIB TOSITUMOMAB TOVORAFENIB TRAMETINIB TRASTUZUMAB TREMELIMUMAB TRETINOIN TUCATINIB
        UMBRALISIB UPIFITAMAB VANDETANIB VELIPARIB VEMURAFENIB VENETOCLAX VIMSELTINIB VISMODEGIB
        VORINOSTAT ZANUBRUTINIB GLOFITAMAB LAZERTINIB REPOTRECTINIB TARLATAMAB VORASIDENIB
        ZANIDATAMAB ZENOCUTUZUMAB ZOLBETUXIMAB
    """,
    "immune-ici": """
        ATEZOLIZUMAB AVELUMAB CEMIPLIMAB COSIBELIMAB DURVALUMAB IPILIMUMAB NIVOLUMAB PEMBROLIZUMAB
        PENPULIMAB RETIFANLIMAB TISLELIZUMAB TORIPALIMAB
    """,
    "immune-cart": """
        AFAMITRESGENE AXICABTAGENE BREXUCABTAGENE CILTACABTAGENE IDECABTAGENE LISOCABTAGENE
        NADOFARAGENE OBECABTAGENE TISAGENLECLEUCEL
    """,
    "immune-other": """
        ALDESLEUKIN DENILEUKIN INTERFERON LEVAMISOLE PEGINTERFERON ROPEGINTERFERON SIPULEUCEL
        TALIMOGENE LIFILEUCEL
    """,
}
THERAPY_AGENTS = {cls: names.split() for cls, names in THERAPY_AGENTS.items()}

# Agent -> therapy class (306 agents, each in one class).
AGENT_CLASS = {agent: cls for cls, agents in THERAPY_AGENTS.items() for agent in agents}

IMMUNE_CLASSES = ("immune-ici", "immune-cart", "immune-other")

# Names that are classed by a fixed agent instead of their first word:
# (how the upper-case name is tested, the text, the agent).
AGENT_OVERRIDES = [
    ("startswith", "ADO-TRASTUZUMAB", "TRASTUZUMAB"),
    ("startswith", "FAM-TRASTUZUMAB", "TRASTUZUMAB"),
    ("contains", "IBRITUMOMAB", "IBRITUMOMAB"),
    ("startswith", "TOSITUMOMAB", "TOSITUMOMAB"),
    ("startswith", "ZIV-AFLIBERCEPT", "AFLIBERCEPT"),
]


def drug_agent(name: Column) -> Column:
    """Agent a drug is classed by: an override, else the upper-cased leading token."""
    up = F.upper(name)
    expr = None
    for how, text, agent in AGENT_OVERRIDES:
        pred = up.startswith(text) if how == "startswith" else up.contains(text)
        expr = F.when(pred, F.lit(agent)) if expr is None else expr.when(pred, F.lit(agent))
    return expr.otherwise(leading_token(up))


def therapy_class(agent: Column) -> Column:
    """Therapy class of an agent, NULL when the agent is not an anticancer drug."""
    return map_lookup(agent, AGENT_CLASS)
