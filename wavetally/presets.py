"""Preset rules for a worldwide data science survey, 2020 to 2022.

The CLI falls back to these when no rule tables are provided.
"""

from collections.abc import Sequence

from wavetally.plans.cohort import ReportStyle
from wavetally.rules import CountryFixes, Recodes, Rules

# Answers that were renamed or shortened between waves, keyed by canonical question.
RENAMED_ANSWERS = {
    "country": {
        "United States of America": "USA",
        "United Kingdom of Great Britain and Northern Ireland": "UK",
        "Hong Kong (S.A.R.)": "Hong Kong",
        "Iran, Islamic Republic of...": "Iran",
        "Viet Nam": "Vietnam",
        "Republic of Korea": "South Korea",
    },
    "education": {
        "Bachelor’s degree": "Bachelor's degree",
        "Master’s degree": "Master's degree",
        "Some college/university study without earning a bachelor’s degree": (
            "Some college, no degree"
        ),
        "No formal education past high school": "High school or lower",
        "I prefer not to answer": "Prefer not to answer",
    },
    "salary": {
        "$0-999": "0-999",
        "300,000-500,000": "300,000-499,999",
        "$500,000-999,999": "500,000-999,999",
        "> $500,000": "1,000,000",
        ">$1,000,000": "1,000,000",
    },
    "job_title": {
        "Product Manager": "Product/Project Manager",
        "Data Analyst (Business, Marketing, Financial, Quantitative, etc)": "Data Analyst",
        "Developer Relations/Advocacy": "Developer Advocate",
        "Machine Learning/ MLops Engineer": "Machine Learning Engineer",
        "Manager (Program, Project, Operations, Executive-level, etc)": "Product/Project Manager",
    },
    "ide_tool": {"Jupyter (JupyterLab, Jupyter Notebooks, etc) ": "Jupyter Notebook"},
    "coding_exp_years": {"1-2 years": "1-3 years"},
}

# Answer options with their exact whitespace padding from the exports. Only these are trimmed.
PADDED_ANSWERS = {
    "ide_tool": (
        " RStudio ",
        " PyCharm ",
        "  Spyder  ",
        "  Notepad++  ",
        "  Sublime Text  ",
        "  Vim / Emacs  ",
        " MATLAB ",
        " Visual Studio ",
        " Visual Studio Code (VSCode) ",
        " Jupyter Notebook",
        "JupyterLab ",
    ),
    "visualization": (
        " Matplotlib ",
        " Seaborn ",
        " Plotly / Plotly Express ",
        " Ggplot / ggplot2 ",
        " Shiny ",
        " D3 js ",
        " Altair ",
        " Bokeh ",
        " Geoplotlib ",
        " Leaflet / Folium ",
        " Pygal ",
        " Dygraphs ",
        " Highcharter ",
    ),
    "ml_framework": (
        "  Scikit-learn ",
        "  TensorFlow ",
        " Keras ",
        " PyTorch ",
        " Fast.ai ",
        " MXNet ",
        " Xgboost ",
        " LightGBM ",
        " CatBoost ",
        " Prophet ",
        " H2O 3 ",
        " Caret ",
        " Tidymodels ",
        " JAX ",
        " PyTorch Lightning ",
        " Huggingface ",
    ),
}

# Country name mappings for the GDP and wage sources, and fallback currencies for countries
# without a minimum wage.
COUNTRY_FIXES = CountryFixes(
    gdp_names={"Hong Kong, China": "Hong Kong", "UAE": "United Arab Emirates"},
    wage_names={
        "Czechia": "Czech Republic",
        "Hong Kong, China": "Hong Kong",
        "Iran (Islamic Republic of)": "Iran",
        "Republic of Korea": "South Korea",
        "Russian Federation": "Russia",
        "Taiwan, China": "Taiwan",
        "Türkiye": "Turkey",
        "United Kingdom of Great Britain and Northern Ireland": "UK",
        "United States of America": "USA",
        "Viet Nam": "Vietnam",
    },
    currencies={
        "Singapore": "SGD",
        "Italy": "EUR",
        "United Arab Emirates": "AED",
        "Sweden": "SEK",
        "Austria": "EUR",
        "Denmark": "DKK",
        "Ethiopia": "ETB",
        "Norway": "NOK",
    },
)

# Exchange rates at the end of 2022. Most are quoted in units per USD, four in USD per unit.
UNITS_PER_USD = {
    "USD": 1.0,
    "EUR": 0.9398,
    "JPY": 132.65,
    "CNY": 6.986,
    "TWD": 30.65,
    "KRW": 1301.61,
    "GBP": 0.83,
    "AUD": 1.47,
    "CAD": 1.36,
    "BRL": 5.2365,
    "MXN": 19.797,
    "ZAR": 17.34,
    "TRY": 18.7,
    "RUB": 70.0,
    "HKD": 7.7852,
    "SGD": 1.3505,
    "MYR": 4.4004,
    "THB": 34.5,
    "PHP": 55.0,
    "VND": 23600.0,
    "EGP": 24.7,
    "SEK": 10.46,
    "NOK": 9.86,
    "DKK": 7.0,
    "PLN": 4.39,
    "CZK": 23.85,
    "HUF": 391.5,
    "ILS": 3.52,
    "CLP": 869.75,
    "COP": 4873.5,
    "RON": 4.64,
    "TND": 3.12,
    "PEN": 3.81,
    "KZT": 464.0,
    "ARS": 177.13,
    "BDT": 104.2,
    "PKR": 225.4,
    "NGN": 448.55,
    "IRR": 42000.0,
    "IQD": 1459.5,
    "MAD": 10.22,
    "UAH": 36.94,
    "KES": 123.6,
    "UGX": 3700.0,
    "ETB": 53.2,
    "GHS": 9.0,
    "ZWL": 654.1,
    "SAR": 3.75,
    "AED": 3.6725,
    "CHF": 0.923,
    "BHD": 0.377,
    "DZD": 138.5,
    "LKR": 366.7,
    "BYN": 2.52,
}
USD_PER_UNIT = {"XAF": 0.0016, "INR": 0.012, "NPR": 0.0075, "IDR": 0.000064}


def _build_trim_mapping(labels: Sequence[str]) -> dict[str, str]:
    return {label: label.strip() for label in labels}


DATA_SCIENCE_RULES = Rules(
    recodes=Recodes(
        {
            question: RENAMED_ANSWERS.get(question, {})
            | _build_trim_mapping(PADDED_ANSWERS.get(question, ()))
            for question in RENAMED_ANSWERS | PADDED_ANSWERS
        }
    ),
    country_fixes=COUNTRY_FIXES,
    usd_rates={currency: 1 / units for currency, units in UNITS_PER_USD.items()}
    | USD_PER_UNIT,
)

# Report category overrides for two questions in this survey's crosswalk (work and resources),
# and two label overrides that keep shortened labels distinct on a chart axis.
DATA_SCIENCE_STYLE = ReportStyle(
    category_moves={
        "industry": "職業與工作相關分析",
        "first_started_helpful": "外部資源與趨勢追蹤",
    },
    relabels={
        "Visual Studio": "Visual\N{IDEOGRAPHIC SPACE}Studio",
        "Build and/or run the data infrastructure that my business uses for storing, analyzing, "
        "and operationalizing data": (
            "Build or/and run the data infrastructure that my business uses for storing, "
            "analyzing, and operationalizing data"
        ),
    },
)
