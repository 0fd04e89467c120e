"""Reading named extracts, converting raw text extracts, validating inputs and writing results."""
