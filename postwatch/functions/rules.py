"""Fixed keyword lists used by the posting screens.

These values define the classification rules; changing them changes which
postings are kept, so they are kept together here in their natural order.
"""

# Region rule 1: a location containing any of these is India.
INDIA_TERMS = [
    "india", "bengaluru", "bangalore", "delhi", "mumbai", "hyderabad", "pune", "gurugram",
    "noida", "chennai",
]

# Region rule 2: a location containing any of these (and neither "us" nor
# "united states") is outside the target regions.
FOREIGN_TERMS = [
    "emea", "apac", "uk", "london", "canada", "toronto", "vancouver", "ontario",
    "europe", "germany", "berlin", "france", "paris", "australia", "sydney", "melbourne", "ireland",
    "dublin", "singapore", "mexico", "brazil", "spain", "poland",
]

# Region rule 3: a trimmed location equal to one of these spellings is the USA.
USA_SPELLINGS = ["us", "usa", "u.s.", "u.s.a.", "united states"]

# Region rule 4: a location containing any of these markers is the USA.
USA_MARKERS = [
    " us",
    ", us",
    "usa",
    "united states",
    "u.s.",
    "u.s.a.",
    "remote - us",
    "remote (us)",
    "remote, us",
    "remote - usa",
    "remote (usa)",
    "remote, usa",
    "remote - united states",
    "remote (united states)",
    "remote, united states",
]

# Region rule 5: state names, comma-space state codes and large cities.
USA_PLACES = [
    "alabama", "alaska", "arizona", "arkansas", "california", "colorado", "connecticut", "delaware",
    "florida", "georgia", "hawaii", "idaho", "illinois", "indiana", "iowa", "kansas", "kentucky",
    "louisiana", "maine", "maryland", "massachusetts", "michigan", "minnesota", "mississippi",
    "missouri", "montana", "nebraska", "nevada", "new hampshire", "new jersey", "new mexico",
    "new york", "north carolina", "north dakota", "ohio", "oklahoma", "oregon", "pennsylvania",
    "rhode island", "south carolina", "south dakota", "tennessee", "texas", "utah", "vermont",
    "virginia", "washington", "west virginia", "wisconsin", "wyoming",
    ", al", ", ak", ", az", ", ar", ", ca", ", co", ", ct", ", de", ", fl", ", ga", ", hi", ", id",
    ", il", ", in", ", ia", ", ks", ", ky", ", la", ", me", ", md", ", ma", ", mi", ", mn", ", ms",
    ", mo", ", mt", ", ne", ", nv", ", nh", ", nj", ", nm", ", ny", ", nc", ", nd", ", oh", ", ok",
    ", or", ", pa", ", ri", ", sc", ", sd", ", tn", ", tx", ", ut", ", vt", ", va", ", wa", ", wv",
    ", wi", ", wy", "san francisco", "seattle", "austin", "boston", "chicago", "los angeles", "atlanta",
]

# Staff-level phrases; a normalised title containing one is never an early-career role.
STAFF_PHRASES = [
    "staff engineer",
    "staff software",
    "staff data",
    "staff machine learning",
    "staff ml",
    "staff backend",
    "staff full stack",
    "staff fullstack",
    "staff platform",
    "staff infrastructure",
    "staff site reliability",
    "staff sre",
    "senior staff",
    "principal engineer",
    "principal software",
    "distinguished engineer",
]

# Internship markers and the technical keywords that must accompany them.
INTERNSHIP_MARKERS = ["intern", "internship", "co-op", "coop"]
TECH_KEYWORDS = [
    "software", "sde", "swe", "developer", "engineer", "data", "scientist",
    "analyst", "machine learning", "ml", "ai", "artificial intelligence",
    "applied scientist", "researcher", "backend", "frontend", "full stack",
    "fullstack", "qa", "quality assurance", "programming", "programmer",
]

# Site names tried, in order, when probing a company's Workday tenant.
WORKDAY_PROBE_SITES = ["External", "Careers", "Jobs", "Global", "en-US"]

# Provider order: the order provider scans are combined in, and the
# priority used when attributing a company to a provider.
PROVIDER_ORDER = [
    "greenhouse", "lever", "ashby", "smartrecruiters", "workday", "amazon", "google", "meta",
]

# Public hosts used to build posting URLs that a payload leaves out.
AMAZON_JOBS_HOST = "https://jobs.amazon.example"
SMARTRECRUITERS_JOBS_HOST = "https://jobs.smartrecruiters.example"
META_JOBS_BASE = "https://careers.meta.example/jobs"

# Greenhouse hosts: two public board hosts and the API host.
GREENHOUSE_PUBLIC_HOSTS = ["boards.greenhouse.example", "job-boards.greenhouse.example"]
GREENHOUSE_API_HOST = "boards-api.greenhouse.example"

# Workday host suffixes: tenant-hosted career sites and the shared recruiting site.
WORKDAY_JOBS_HOST_SUFFIX = "myworkdayjobs.example"
WORKDAY_SITE_HOST_SUFFIX = "myworkdaysite.example"

# Thresholds.
MATCH_NUMERATOR, MATCH_DENOMINATOR = 7, 20  # similarity accepted at 2M/(a+b) >= 0.70
REPOST_HOURS = 5
SEARCH_REPOST_HOURS = 48
DIGEST_BATCH_SIZE = 10
MAX_FEED_PAGES = 20
FEED_PAGE_SIZE = 20
AMAZON_MAX_PAGES = 5
AMAZON_PAGE_SIZE = 10
SMARTRECRUITERS_LIMIT = 50
AMAZON_CATEGORY = "software-development"
