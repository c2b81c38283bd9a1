"""Service, failure, fleet, returns and network analyses built on the silver tables or the trip fact table."""
