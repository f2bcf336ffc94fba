"""Tables extracted from stored web pages, and the lists of pages a crawler should fetch next."""
