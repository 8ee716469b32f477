"""DataFrame-to-DataFrame building blocks, grouped by subject.

``trips``    parsing, departure and arrival counts, station activity, flows
``stations`` station dimension helpers: positions, districts, bounds, listings
``weather``  weather and rain cleaning, site lookup, hourly matching
"""
