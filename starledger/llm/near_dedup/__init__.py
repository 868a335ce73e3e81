"""Near-duplicate detection by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018)."""
