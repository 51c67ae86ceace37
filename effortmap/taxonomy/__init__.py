"""Sampling bias analysis by species and higher taxonomic rank."""
