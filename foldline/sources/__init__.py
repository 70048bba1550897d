"""Table readers, the raw feed decoder and the model and dictionary stores."""
