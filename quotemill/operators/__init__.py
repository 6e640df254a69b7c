"""Generic lazy DataFrame transformations, independent of feeds, markets and table names."""
