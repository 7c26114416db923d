from keepwatch.cli import main

raise SystemExit(main())
