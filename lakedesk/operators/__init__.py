"""DataFrame operators: browsing, previews, paging and catalog lookups."""
