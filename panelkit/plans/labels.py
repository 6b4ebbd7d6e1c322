"""Labels of the regional statistics that the jobs select on (text must match the data exactly)."""

# Units of constant-price volume indices contain this word ("constant").
CONSTANT_PRICES = "постоянных"

# kind_of_activity of mineral extraction, the resource sector.
EXTRACTION = "Добыча полезных ископаемых"

# kind_of_activity of household production (employers of domestic staff).
HOME_PRODUCTION = "Домашние хозяйства как работодатели"

# kind_of_activity of the whole economy.
TOTAL_ACTIVITY = "Всего по экономике"

# Indicators: gross value added, gross regional product per capita, average population.
GDP_INDICATOR = "Валовая добавленная стоимость"
GDP_PC_INDICATOR = "Валовой региональный продукт на душу населения"
POPULATION_INDICATOR = "Среднегодовая численность населения"

# Region code whose territories are left out of the resource panel.
EXCLUDED_REGION_CODE = "45"

# Control sectors of the panel: series name and its kind_of_activity label.
SECTORS: dict[str, str] = {
    "construction": "Строительство",
    "military": "Госуправление и оборона; соцобеспечение",
    "manufacturing": "Обрабатывающие производства",
    "healthcare": "Здравоохранение и социальные услуги",
    "education": "Образование",
    "energy": "Энергетика; газ и пар",
    "agriculture": "Сельское хозяйство и рыболовство",
    "retail": "Торговля; ремонт автотранспорта",
    "transport": "Транспорт и хранение",
    "hospitality": "Гостиницы и общепит",
}

SECTOR_COLUMNS = [f"log_{s}_gdp" for s in SECTORS]
