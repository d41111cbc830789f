-- include: given_golden
