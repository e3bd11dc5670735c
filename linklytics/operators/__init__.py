"""DataFrame operators of the service's data work.

``catalog`` creates and changes links, ``redirects`` decides what each logged
request was served, ``enrich`` derives client details, ``reports`` ranks and
counts clicks, ``opengraph`` reads page metadata and ``sketches`` gives
approximate answers with stated error bounds.
"""
