SELECT code, country, year, basic, limited, unimproved, surface, basic_rate_change FROM access_levels
