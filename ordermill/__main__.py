from ordermill.cli import main

raise SystemExit(main())
